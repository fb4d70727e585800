"""Order statistics computed from a materialized ordering of each group's distinct values.

An ordering is a cumulative frequency table: one row per group and `value`, with its frequency in `ties` and its
cumulative frequency in `running_ties`. A value covers the zero-based positions `[running_ties - ties, running_ties)`.
Building an ordering requires a distributed sort; each statistic then needs only one or two filtered scans.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerlens.functions.expressions import literal, aliased_columns
from peerlens.operators.combine import join_null_safe
from peerlens.operators.hot_groups import with_range_partitioned_totals
from peerlens.sources.scratch import materialize

Levels = Mapping[str, float]


def build_value_ordering(
    df: DataFrame, keys: Sequence[str], **aggregates: str
) -> DataFrame:
    """Materialize the ordering of `value` for groups of any size, with extra `aggregates` per distinct value.

    Nulls sort last. `total_ties` is the group's non-null count, while `group_size` includes nulls. Pre-aggregating
    avoids sorting heavily duplicated values.
    """
    value_counts = df.groupBy(*keys, "value").agg(
        *aliased_columns(ties="count(value)", rows="count(*)", **aggregates)
    )
    cumulative_counts = with_range_partitioned_totals(
        value_counts, keys, [F.asc_nulls_last("value")], ["ties", "rows"]
    )
    return materialize(
        cumulative_counts.withColumnRenamed("total_rows", "group_size").drop(
            "rows", "running_rows"
        )
    )


def read_quantiles(
    ordering: DataFrame, keys: Sequence[str], levels: Levels
) -> DataFrame:
    """Return one row per group that has a non-null value, with a quantile column for each level."""
    return (
        ordering.where(covers_any_quantile(levels))
        .groupBy(*keys)
        .agg(*aliased_columns(**_quantiles(levels)))
    )


def read_quantiles_and_mad(
    ordering: DataFrame, keys: Sequence[str], levels: Levels
) -> DataFrame:
    """Return each group's `total_ties`, plus the quantiles and `mad` of its `total_ties` smallest values.

    `levels` must include `p50`.

    The half of the values closest to the median is contiguous in sort order, so the MAD comes from the endpoints of one
    sliding window. A coarse scan tests that window at every sqrt(n)-th position, and a fine scan tests every position
    between the best two. No task receives more than O(sqrt(n)) values per group.
    """
    window_size = "(total_ties + 1) div 2"
    stride = "bigint(ceil(sqrt(total_ties)))"
    search_input = ordering.where("ties > 0").selectExpr(
        "*", f"{window_size} AS _window", f"{stride} AS _stride"
    )
    # Slide the window right while the outgoing value is further from the median than the incoming value.
    shift_count_expr = (
        "size(filter(_lows, (low, i) -> p50 - low > get(_highs, i + {}) - p50))".format
    )

    coarse_scan = _values_at_positions(
        search_input,
        keys,
        _quantiles(levels),
        covers_any_quantile(levels),
        "_stride",
        _lows="0",
        _highs="_window",
    )
    search_offsets = materialize(
        coarse_scan.selectExpr(
            *keys,
            *levels,
            f"greatest({shift_count_expr(0)} - 1, 0) * {stride} AS _base",
        )
    )
    passthrough_exprs = {name: f"max({name})" for name in levels}
    fine_input = join_null_safe(search_input, search_offsets, keys)
    fine_scan = _values_at_positions(
        fine_input,
        keys,
        passthrough_exprs,
        "false",
        "1",
        _lows="_base",
        _highs="_base + _window - 1",
    )
    inner_deviation = (
        "greatest(abs(get(_lows, _at) - p50), abs(get(_highs, _at) - p50))"
    )
    outer_deviation = (
        "least(abs(get(_lows, _at - 1) - p50), abs(get(_highs, _at + 1) - p50))"
    )
    return fine_scan.selectExpr("*", f"{shift_count_expr(1)} AS _at").selectExpr(
        *keys,
        "total_ties",
        *levels,
        f"if(total_ties % 2 = 1, {inner_deviation}, ({inner_deviation} + {outer_deviation}) / 2) AS mad",
    )


def covers_any_quantile(levels: Levels) -> str:
    """Return a SQL predicate matching the ordering rows needed to interpolate any quantile in `levels`."""
    return " OR ".join(
        _covers_index(f"{round_fn}({_quantile_position(level)})")
        for level in levels.values()
        for round_fn in ("floor", "ceil")
    )


def _values_at_positions(
    ordering: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, str],
    keep_condition: str,
    step: str,
    **starts: str,
) -> DataFrame:
    """Collect up to `_stride` + 2 values per group from each position in `starts`, spaced `step` positions apart.

    The `aggregates` are computed in the same scan, over at least the rows matching `keep_condition`.
    """

    def count_samples_before(start: str, end: str) -> str:
        return f"least(greatest((least({end}, total_ties) - ({start}) + {step} - 1) div {step}, 0), _stride + 2)"

    sample_counts = {
        name: f"int({count_samples_before(start, 'running_ties')} - {count_samples_before(start, 'running_ties - ties')})"
        for name, start in starts.items()
    }
    sample_arrays = {
        name: f"sort_array(flatten(collect_list(array_repeat(value, {name}))))"
        for name in starts
    }
    return (
        ordering.select("*", *aliased_columns(**sample_counts))
        .where(f"{' + '.join(starts)} > 0 OR {keep_condition}")
        .groupBy(*keys, "total_ties")
        .agg(*aliased_columns(**aggregates, **sample_arrays))
    )


def _quantiles(levels: Levels) -> dict[str, str]:
    quantiles = {}
    for name, level in levels.items():
        position = _quantile_position(level)
        lower, upper = (
            f"max(value) FILTER (WHERE {_covers_index(f'{round_fn}({position})')})"
            for round_fn in ("floor", "ceil")
        )
        interpolated = f"max(ceil({position}) - {position}) * {lower} + max({position} - floor({position})) * {upper}"
        quantiles[name] = f"if({lower} = {upper}, {lower}, {interpolated})"
    return quantiles


def _quantile_position(level: float) -> str:
    return f"{literal(level)} * (total_ties - 1)"


def _covers_index(index: str) -> str:
    return f"(running_ties - ties <= {index} AND {index} < running_ties)"

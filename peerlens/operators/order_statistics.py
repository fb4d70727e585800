"""Exact quantiles, median absolute deviations (MAD) and ranks for groups of any size.

Quantile q of n values is linearly interpolated at position q * (n - 1) in ascending order. Nulls are ignored.
Groups within the size limit are sorted in a single task. Hot groups produce the same results without being shuffled
to one task: quantile-only queries use bucket counts, and all other statistics come from one distributed sort of the
distinct values. Inputs are scanned several times and must be deterministic.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from peerlens.functions.expressions import literal, aliased_columns, over
from peerlens.operators.combine import join_null_safe, melt
from peerlens.operators.hot_groups import apply_by_group_size, with_running_totals
from peerlens.operators.ordered_values import (
    Levels,
    covers_any_quantile,
    build_value_ordering,
    read_quantiles,
    read_quantiles_and_mad,
)
from peerlens.operators.salting import (
    ALL_SALTS_MASK,
    SALT_MASK_AGG,
    replicate_per_salt,
    salt_expr,
)
from peerlens.sources.scratch import materialize

MEDIAN: Levels = {"p50": 0.5}
QUARTILES: Levels = {"p25": 0.25, "p50": 0.5, "p75": 0.75}

# Order-preserving logarithmic buckets about 1.6% wide. Fewer than 100,000 buckets cover all doubles.
LOG_BUCKET_EXPR = "rint(signum(value) * log1p(abs(value)) * 64)"


def group_quantiles(
    rows: DataFrame, keys: Sequence[str], column: str, levels: Levels
) -> DataFrame:
    """Return the keys and one quantile column per entry in `levels`, for each group with a non-null value in `column`."""

    def compute_small_group_quantiles(groups_df: DataFrame) -> DataFrame:
        return quantiles_by_sorting(groups_df.where("value IS NOT NULL"), keys, levels)

    values = rows.selectExpr(*keys, f"double({column}) AS value")
    return apply_by_group_size(
        values,
        keys,
        compute_small_group_quantiles,
        partial(quantiles_by_counting, keys=keys, levels=levels),
    )


def quantiles_by_sorting(
    groups_df: DataFrame, keys: Sequence[str], levels: Levels, **aggregates: str
) -> DataFrame:
    """Compute quantiles of `value` and any extra `aggregates` in one pass, for groups within the size limit."""
    quantiles = {}
    for name, level in levels.items():
        position = f"{literal(level)} * (size(_sorted) - 1)"
        lower, upper = (
            f"get(_sorted, int({round_fn}({position})))"
            for round_fn in ("floor", "ceil")
        )
        interpolated = f"(ceil({position}) - {position}) * {lower} + ({position} - floor({position})) * {upper}"
        quantiles[name] = f"if({lower} = {upper}, {lower}, {interpolated})"
    aggregated = groups_df.groupBy(*keys).agg(
        *aliased_columns(_sorted="sort_array(collect_list(value))", **aggregates)
    )
    return aggregated.select(*keys, *aliased_columns(**quantiles), *aggregates)


def quantiles_by_counting(
    rows: DataFrame, keys: Sequence[str], levels: Levels
) -> DataFrame:
    """Compute quantiles of `value` in two scans, without sorting or shuffling the entire group.

    The first scan counts values per bucket to find the buckets containing the quantile positions. The second
    filters to those buckets, so only their distinct values are sorted.
    """
    values = rows.where("value IS NOT NULL").selectExpr(
        *keys, "value", f"{LOG_BUCKET_EXPR} AS _band"
    )
    target_buckets = (
        values.groupBy(*keys, "_band")
        .agg(*aliased_columns(ties="count(*)"))
        .selectExpr(
            "*",
            f"sum(ties) {over(keys, '_band')} AS running_ties",
            f"sum(ties) {over(keys)} AS total_ties",
        )
        .where(covers_any_quantile(levels))
        .selectExpr(
            *keys, "_band", "running_ties - ties AS _before", "total_ties AS _total"
        )
    )
    bucket_keys = [*keys, "_before", "_total"]
    candidates = join_null_safe(values, materialize(target_buckets), [*keys, "_band"])
    value_counts = materialize(
        candidates.groupBy(*bucket_keys, "value").agg(*aliased_columns(ties="count(*)"))
    )
    cumulative_counts = with_running_totals(
        value_counts, bucket_keys, ["value"], ["ties"]
    ).selectExpr(
        *keys,
        "value",
        "ties",
        "_before + running_ties AS running_ties",
        "_total AS total_ties",
    )
    return read_quantiles(cumulative_counts, keys, levels)


def robust_statistics(
    rows: DataFrame, keys: Sequence[str], columns: Sequence[str], levels: Levels
) -> DataFrame:
    """Return one row per group with `group_size` and, for each column, `<column>_<level>` and unscaled `<column>_mad`.

    `levels` must include the median as `p50`.
    """

    def summarize_small_groups(groups_df: DataFrame) -> DataFrame:
        return (
            _with_window_statistics(groups_df, keys, columns, levels)
            .drop(*columns)
            .dropDuplicates(list(keys))
        )

    def summarize_hot_groups(groups_df: DataFrame) -> DataFrame:
        ordering = build_value_ordering(
            melt(groups_df, keys, columns, "_column", "double"), [*keys, "_column"]
        )
        return _statistics_from_ordering(ordering, keys, columns, levels)

    return apply_by_group_size(
        rows.select(*keys, *columns), keys, summarize_small_groups, summarize_hot_groups
    )


def with_ranks(
    rows: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    levels: Levels | None = None,
) -> DataFrame:
    """Add `group_size` and `<column>_below`, the number of smaller values in the row's group.

    Nulls sort last. If `levels` is given, also add the group's `robust_statistics` to each row.
    """

    def rank_small_groups(groups_df: DataFrame) -> DataFrame:
        rank_exprs = {
            f"{name}_below": f"rank() {over(keys, f'{name} NULLS LAST')} - 1L"
            for name in columns
        }
        ranked = groups_df.select("*", *aliased_columns(**rank_exprs))
        if levels:
            return _with_window_statistics(ranked, keys, columns, levels)
        return ranked.selectExpr("*", f"count(*) {over(keys)} AS group_size")

    def rank_hot_groups(groups_df: DataFrame) -> DataFrame:
        salted = groups_df.selectExpr("*", f"{salt_expr(*groups_df.columns)} AS salt")
        values = melt(salted, [*keys, "salt"], columns, "_column", "double")
        ordering = build_value_ordering(values, [*keys, "_column"], salts=SALT_MASK_AGG)
        for name in columns:
            ranks = ordering.where(f"_column = '{name}'").selectExpr(
                *keys,
                f"value AS {name}",
                "salts",
                f"running_ties - ties AS {name}_below",
            )
            salted = join_null_safe(
                salted, replicate_per_salt(ranks), [name, *keys, "salt"], "left"
            )
        summary = _statistics_from_ordering(ordering, keys, columns, levels).selectExpr(
            "*", f"{ALL_SALTS_MASK} AS salts"
        )
        return join_null_safe(
            salted, materialize(replicate_per_salt(summary)), [*keys, "salt"]
        ).drop("salt")

    return apply_by_group_size(rows, keys, rank_small_groups, rank_hot_groups)


def _statistics_from_ordering(
    ordering: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    levels: Levels | None,
) -> DataFrame:
    """Compute `robust_statistics` from a multi-column value ordering. Without `levels`, return only group sizes."""
    ordering_keys = [*keys, "_column"]
    sizes = ordering.where("running_ties = total_ties").select(*keys, "group_size")
    if not levels:
        return sizes.distinct()
    pivot_exprs = {
        f"{name}_{statistic}": f"max({statistic}) FILTER (WHERE _column = '{name}')"
        for name in columns
        for statistic in (*levels, "mad")
    }
    statistics = sizes.unionByName(
        read_quantiles_and_mad(ordering, ordering_keys, levels),
        allowMissingColumns=True,
    )
    return statistics.groupBy(*keys).agg(
        *aliased_columns(group_size="max(group_size)", **pivot_exprs)
    )


def _with_window_statistics(
    rows: DataFrame, keys: Sequence[str], columns: Sequence[str], levels: Levels
) -> DataFrame:
    """Add group statistics to each row, for groups within the size limit. All windows share one shuffle."""
    group_window = over(keys)
    levels_sql = ", ".join(map(literal, levels.values()))
    return (
        rows.selectExpr(
            "*",
            f"count(*) {group_window} AS group_size",
            *(
                f"percentile({name}, array({levels_sql})) {group_window} AS {name}_quantiles"
                for name in columns
            ),
        )
        .selectExpr(
            *rows.columns,
            "group_size",
            *(
                f"{name}_quantiles[{i}] AS {name}_{level}"
                for name in columns
                for i, level in enumerate(levels)
            ),
        )
        .selectExpr(
            "*",
            *(
                f"percentile(abs({name} - {name}_p50), 0.5) {group_window} AS {name}_mad"
                for name in columns
            ),
        )
    )

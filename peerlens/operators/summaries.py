"""Histograms, column statistics, correlations and box plot statistics for tables of any size."""

import math
from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame

from peerlens.functions.expressions import literal, aliased_columns
from peerlens.operators.combine import join_null_safe, melt, full_outer_join_all
from peerlens.operators.order_statistics import QUARTILES, group_quantiles
from peerlens.sources.inputs import create_literal_df
from peerlens.sources.scratch import materialize

WHISKER_IQR_MULTIPLIER = 1.5


def histogram(
    df: DataFrame, column: str, num_bins: int, logarithmic: bool = False
) -> DataFrame:
    """Return the `row_count` of `num_bins` equal-width bins from the minimum to the maximum, including empty bins.

    The last bin includes its upper bound. A logarithmic histogram uses only positive values. The result is empty if
    there are fewer than two distinct values. `df` is scanned twice.
    """
    values_df = df.selectExpr(f"double({column}) AS value").where(
        "value > 0" if logarithmic else "value IS NOT NULL"
    )
    min_value, max_value = values_df.selectExpr("min(value)", "max(value)").first()
    if min_value == max_value:
        return create_literal_df(
            df.sparkSession,
            [],
            "bin_index int, lower_bound double, upper_bound double, row_count bigint",
        )
    low, high = (
        (math.log10(min_value), math.log10(max_value))
        if logarithmic
        else (min_value, max_value)
    )
    start, span = literal(low), literal(high - low)

    def edge_expr(index: str) -> str:
        linear_edge = f"{start} + {span} * ({index}) / {num_bins}"
        inner_edge = f"power(10, {linear_edge})" if logarithmic else linear_edge
        return f"CASE {index} WHEN 0 THEN {literal(min_value)} WHEN {num_bins} THEN {literal(max_value)} ELSE {inner_edge} END"

    bin_expr = f"floor(try_divide({'log10(value)' if logarithmic else 'value'} - {start}, {span}) * {num_bins})"
    binned_df = values_df.selectExpr(
        f"int(greatest(least({bin_expr}, {num_bins - 1}), 0)) AS bin_index", "1 AS hits"
    )
    all_bins_df = df.sparkSession.range(num_bins, numPartitions=1).selectExpr(
        "int(id) AS bin_index", "0 AS hits"
    )
    return (
        binned_df.union(all_bins_df)
        .groupBy("bin_index")
        .agg(
            *aliased_columns(
                lower_bound=edge_expr("bin_index"),
                upper_bound=edge_expr("bin_index + 1"),
                row_count="sum(hits)",
            )
        )
    )


def describe(
    df: DataFrame, categorical: Sequence[str], numeric: Sequence[str]
) -> DataFrame:
    """Profile each column in one row: distinct count and mode if categorical, moments and quartiles if numeric.

    All statistics are exact. Ties for the mode resolve to the smallest value. `df` is scanned several times.
    """
    mode_expr = "min(named_struct('rarity', -count, 'value', value))"
    frequencies_df = (
        melt(df, [], categorical, "column_name", "string")
        .dropna()
        .groupBy("column_name", "value")
        .count()
    )
    categorical_stats_df = frequencies_df.groupBy("column_name").agg(
        *aliased_columns(
            n_values="sum(count)",
            n_distinct="count(*)",
            top_value=f"{mode_expr}.value",
            top_count=f"-{mode_expr}.rarity",
        )
    )
    numeric_df = melt(df, [], numeric, "column_name", "double").where(
        "value IS NOT NULL"
    )
    moments_df = numeric_df.groupBy("column_name").agg(
        *aliased_columns(
            n_values="count(*)",
            mean_value="avg(value)",
            std_value="stddev_samp(value)",
            min_value="min(value)",
            max_value="max(value)",
        )
    )
    quartiles_df = group_quantiles(numeric_df, ["column_name"], "value", QUARTILES)
    names_df = create_literal_df(
        df.sparkSession,
        [[name] for name in (*categorical, *numeric)],
        "column_name string",
    )
    return full_outer_join_all(
        [names_df, categorical_stats_df, moments_df, quartiles_df], ["column_name"]
    ).selectExpr(
        "column_name",
        "coalesce(n_values, 0) AS n_values",
        *("n_distinct", "top_value", "top_count"),
        *("mean_value", "std_value", "min_value", *QUARTILES, "max_value"),
    )


def correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of every ordered column pair over the rows where both are non-null.

    The correlation is null if either column is constant on those rows. Each unordered pair is aggregated once, in a
    single pass.
    """
    pairs = list(combinations_with_replacement(range(len(columns)), 2))
    stack_args = ", ".join(
        f"{i}, {j}, double({columns[i]}), double({columns[j]})" for i, j in pairs
    )
    pearson = "if(i = j, 1, greatest(least(try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y)), 1), -1))"
    names = f"array({', '.join(map(literal, columns))})"
    return (
        df.selectExpr(f"stack({len(pairs)}, {stack_args}) AS (i, j, x, y)")
        .where("x IS NOT NULL AND y IS NOT NULL")
        .union(
            create_literal_df(
                df.sparkSession,
                [(i, j, None, None) for i, j in pairs],
                "i int, j int, x double, y double",
            )
        )
        .groupBy("i", "j")
        .agg(
            *aliased_columns(
                n_rows="count(x)",
                correlation=f"if(min(x) < max(x) AND min(y) < max(y), {pearson}, NULL)",
            )
        )
        .selectExpr(
            "explode(array_distinct(array(array(i, j), array(j, i)))) AS pair",
            "n_rows",
            "correlation",
        )
        .selectExpr(
            f"{names}[pair[0]] AS feature_a",
            f"{names}[pair[1]] AS feature_b",
            "n_rows",
            "correlation",
        )
    )


def box_statistics(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Compute exact quartiles, Tukey whiskers and the outlier count per group. `df` is scanned three times."""
    values_df = df.selectExpr(*keys, f"{column} AS value").where("value IS NOT NULL")
    quartiles_df = materialize(group_quantiles(values_df, keys, "value", QUARTILES))
    fence_offset = f"{literal(WHISKER_IQR_MULTIPLIER)} * (p75 - p25)"
    return (
        join_null_safe(values_df, quartiles_df, keys)
        .groupBy(*keys)
        .agg(
            *aliased_columns(
                n_values="count(*)",
                whisker_low=f"min(least(value, p25)) FILTER (WHERE value >= p25 - {fence_offset})",
                **{name: f"min({name})" for name in QUARTILES},
                whisker_high=f"max(greatest(value, p75)) FILTER (WHERE value <= p75 + {fence_offset})",
                n_beyond=f"count_if(value < p25 - {fence_offset} OR value > p75 + {fence_offset})",
            )
        )
    )

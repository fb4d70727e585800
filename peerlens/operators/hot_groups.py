"""Skew handling for hot groups, which are too large for a single task.

Window functions and exact percentiles shuffle an entire group to one task. That is the fastest plan for small groups,
but infeasible when a group holds a large share of the table. Operators that need sorted groups therefore compute
group sizes first, and distribute any group over the size limit across the cluster.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from peerlens.functions.expressions import is_tuple_in, aliased_columns, over
from peerlens.operators.combine import join_null_safe
from peerlens.sources.scratch import materialize

GROUP_LIMIT_SETTING = "spark.peerlens.maxRowsPerGroup"
DEFAULT_GROUP_LIMIT = 500_000
# Inline up to this many hot keys in a filter, avoiding an extra Spark job. Larger sets are materialized and joined.
MAX_LISTED_KEYS = 256

Transform = Callable[[DataFrame], DataFrame]


def group_limit(spark: SparkSession) -> int:
    """Return the maximum number of rows per group to process in a single task."""
    return int(spark.conf.get(GROUP_LIMIT_SETTING, str(DEFAULT_GROUP_LIMIT)))


def apply_by_group_size(
    df: DataFrame,
    keys: Sequence[str],
    ordinary: Transform,
    hot: Transform,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Apply `ordinary` to groups within the size limit and `hot` to groups that exceed it.

    `df` is scanned several times, so it should be materialized or cheap to recompute. Pass precomputed `sizes`, with
    a `count` per group, to save one scan.
    """
    sizes = df.groupBy(*keys).count() if sizes is None else sizes
    hot_keys = sizes.where(f"count > {group_limit(df.sparkSession)}").select(*keys)
    collected_keys = hot_keys.take(MAX_LISTED_KEYS + 1)
    if not collected_keys:
        return ordinary(df)
    if not keys:
        return hot(df)
    if len(collected_keys) <= MAX_LISTED_KEYS:
        is_hot = is_tuple_in(keys, collected_keys, hot_keys.schema.simpleString())
        return ordinary(df.where(f"NOT {is_hot}")).unionByName(hot(df.where(is_hot)))
    hot_keys = materialize(hot_keys)
    ordinary_result = ordinary(join_null_safe(df, hot_keys, keys, "left_anti"))
    return ordinary_result.unionByName(
        hot(join_null_safe(df, hot_keys, keys, "left_semi"))
    )


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    columns: Sequence[str],
) -> DataFrame:
    """Add `running_<column>`, the group's cumulative sum including the current row, and `total_<column>`.

    `order_by` must be unique within a group, and `columns` must not contain nulls.
    """

    def with_window_totals(groups_df: DataFrame) -> DataFrame:
        totals = aliased_columns(
            **{f"total_{name}": f"sum({name}) {over(keys)}" for name in columns}
        )
        return groups_df.select("*", *_running_sums(keys, order_by, columns), *totals)

    return apply_by_group_size(
        df,
        keys,
        with_window_totals,
        lambda hot_df: with_range_partitioned_totals(hot_df, keys, order_by, columns),
    )


def with_range_partitioned_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    columns: Sequence[str],
) -> DataFrame:
    """Add the same columns as `with_running_totals`, using range partitioning to handle groups of any size.

    Range partitioning splits the sorted rows evenly, regardless of their distribution. Running sums are computed within
    each partition, then offset by the sum of the preceding partitions. This needs one offset row per partition and group.
    """
    partitioned = materialize(
        df.repartitionByRange(*keys, *order_by).selectExpr(
            "*", "spark_partition_id() AS _slice"
        )
    )
    partition_keys = ["_slice", *keys]
    offsets = (
        partitioned.groupBy(*partition_keys)
        .agg(*aliased_columns(**{name: f"sum({name})" for name in columns}))
        .selectExpr(
            *partition_keys,
            *(
                f"sum({name}) {over(keys, '_slice')} - {name} AS _before_{name}"
                for name in columns
            ),
            *(f"sum({name}) {over(keys)} AS total_{name}" for name in columns),
        )
    )
    local_sums = partitioned.select(
        "*", *_running_sums(partition_keys, order_by, columns)
    )
    return join_null_safe(local_sums, offsets, partition_keys).selectExpr(
        *df.columns,
        *(f"_before_{name} + running_{name} AS running_{name}" for name in columns),
        *(f"total_{name}" for name in columns),
    )


def _running_sums(
    keys: Sequence[str], order_by: Sequence[Column | str], columns: Sequence[str]
) -> list[Column]:
    cumulative_window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return [
        F.expr(f"sum({name})").over(cumulative_window).alias(f"running_{name}")
        for name in columns
    ]

"""Aggregations over many overlapping groups at once, including exact distinct counts.

A row can belong to any number of subtotals and filter selections. To avoid replicating it for each, rows are
pre-aggregated into cells (the finest grain of the relevant columns), and only the cells are replicated and merged.
Sums are additive. Distinct counts use bitmaps: each distinct value (member) gets a dense index within a block, each
cell stores one bitmap per block it uses, and a group's count is the number of set bits in the union of those bitmaps.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from peerlens.functions.expressions import aliased_columns, over

# Spark's bitmaps have 32,768 bits, but most cells have few distinct values, so only this many bits are used and stored.
MEMBERS_PER_BLOCK = 1024
BLOCK_KEYS = ("_shard", "_block")


@dataclass(frozen=True)
class AggregateSpec:
    """SQL expressions for computing an aggregate directly or in two phases.

    `direct` aggregates a group's rows, `per_cell` computes a cell's partial aggregate, and `merged` combines the
    partial aggregates, with `{}` as a placeholder for their column.

    `member` is the column encoded in the bitmap, and `cell_key` is an extra column that cells must be grouped by.
    """

    direct: str
    per_cell: str
    merged: str = "sum({})"
    member: str | None = None
    cell_key: str | None = None


def sum_of(expr: str) -> AggregateSpec:
    return AggregateSpec(f"sum({expr})", f"sum({expr})")


def count_of(expr: str) -> AggregateSpec:
    return AggregateSpec(f"count({expr})", f"count({expr})")


def max_of(expr: str) -> AggregateSpec:
    return AggregateSpec(f"max({expr})", f"max({expr})", "max({})")


def count_distinct_high_cardinality(column: str, where: str = "true") -> AggregateSpec:
    """Build an exact, bitmap-based distinct count for a high-cardinality column with few rows per value."""
    bitmap = (
        f"bitmap_construct_agg(_bit) FILTER (WHERE ({where}) AND {column} IS NOT NULL)"
    )
    direct = f"count(DISTINCT {column})" + (
        "" if where == "true" else f" FILTER (WHERE {where})"
    )
    return AggregateSpec(
        direct,
        f"left({bitmap}, {MEMBERS_PER_BLOCK // 8})",
        "bitmap_count(bitmap_or_agg({}))",
        member=column,
    )


def count_distinct_low_cardinality(column: str) -> AggregateSpec:
    """Build an exact distinct count for a low-cardinality column with any number of rows per value."""
    return AggregateSpec(
        f"count(DISTINCT {column})",
        "count(*)",
        f"count(DISTINCT {column})",
        cell_key=column,
    )


def roll_up(
    df: DataFrame,
    cell_columns: Sequence[str],
    expand_to_groups: Callable[[DataFrame], DataFrame],
    keys: Sequence[str],
    aggregates: Mapping[str, AggregateSpec],
    affinity: Sequence[str] = (),
) -> DataFrame:
    """Compute one row of `aggregates` per group, pre-aggregating by `cell_columns`.

    `expand_to_groups` replicates each cell for every group it belongs to, adding that group's `keys`.
    `affinity` lists cell columns that rarely vary across a member's rows. It only reduces the number of bitmaps.
    """
    member_columns = {spec.member for spec in aggregates.values() if spec.member}
    cell_keys = {spec.cell_key for spec in aggregates.values() if spec.cell_key}
    if member_columns and len(member_columns | cell_keys) > 1:
        raise ValueError(
            "distinct members can be counted together only with others of the same column"
        )
    block_keys = BLOCK_KEYS if member_columns else ()
    if member_columns:
        df = with_bitmap_positions(df, *member_columns, affinity)
    partial_aggregates = aliased_columns(
        **{name: spec.per_cell for name, spec in aggregates.items()}
    )
    merge_exprs = {name: spec.merged.format(name) for name, spec in aggregates.items()}
    cells = df.groupBy(
        *block_keys, *cell_columns, *sorted(cell_keys.difference(cell_columns))
    ).agg(*partial_aggregates)
    groups = (
        expand_to_groups(cells)
        .groupBy(*block_keys, *keys)
        .agg(*aliased_columns(**merge_exprs))
    )
    if not member_columns:
        return groups
    # Each member belongs to exactly one block, so distinct counts are additive across blocks.
    count_exprs = {
        name: f"sum({name})" for name, spec in aggregates.items() if spec.member
    }
    return groups.groupBy(*keys).agg(*aliased_columns(**merge_exprs | count_exprs))


def with_bitmap_positions(
    df: DataFrame, member_column: str, affinity: Sequence[str] = ()
) -> DataFrame:
    """Add `_shard`, `_block` and `_bit`, which together uniquely identify each distinct value of `member_column`.

    Members are hash-partitioned into shards and indexed per shard, so no task depends on another's count. Each block
    stays in its shard's partition, so bitmaps are never shuffled. Members with equal `affinity` get adjacent indices.
    """
    num_shards = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sharded = df.selectExpr(
        "*", f"pmod(hash({member_column}), {num_shards}) AS _shard"
    ).repartitionById(num_shards, "_shard")
    affinity_hash = (
        f"min(hash({', '.join(affinity)})) {over([member_column, '_shard'])}"
        if affinity
        else "0"
    )
    ranked = sharded.selectExpr("*", f"{affinity_hash} AS _home").selectExpr(
        "* EXCEPT (_home)",
        f"dense_rank() {over(['_shard'], f'_home, {member_column}')} - 1L AS _number",
    )
    return ranked.selectExpr(
        "* EXCEPT (_number)",
        f"_number div {MEMBERS_PER_BLOCK} AS _block",
        f"_number % {MEMBERS_PER_BLOCK} AS _bit",
    )

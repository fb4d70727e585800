"""Exact Jaccard verification of shingle sets that share an LSH bucket, without enumerating all pairs.

Only connectivity matters, so two sets that are already connected need no comparison.

1. Compare each set with the most central set in its bucket. This connects typical duplicate groups of any size with
   one comparison per member.
2. Prune buckets that still contain multiple components using an exact upper bound: shingles unique to one set cannot
   be in any intersection. This eliminates documents that only share a passage.
3. Compare the remaining candidates in tiles of bounded size. Members outside a bucket's largest component are
   compared with all its members, and each tile emits only a spanning forest of its matches.

A `node` is a distinct shingle set. `members` has the columns `bucket`, `node` and `size`, and `sets` has `node` and
`shingles`.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from peerlens.functions.expressions import aliased_columns
from peerlens.llm.arrays import Ragged
from peerlens.llm.frames import store
from peerlens.llm.near.components import local_connected_components
from peerlens.operators.salting import (
    SALT_MASK_AGG,
    join_group_summary,
    replicate_per_salt,
    salt_expr,
)

# Per-set overhead added to the shingle count when sizing tiles. This also bounds the number of sets per tile.
SET_WEIGHT = 1000
COLUMN_BATCH_SIZE = 4096


def verify_centre_edges(
    members: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return verified edges to each bucket's centre, the member with the highest `company` (step 1).

    `company` is the total size of all the node's buckets.
    """
    with_centres = join_group_summary(
        members, "bucket", "node", centre="max(struct(company, -size, node)).node"
    )
    pairs = store(
        with_centres.where("node != centre")
        .select("node", "centre", *aliased_columns(salt=salt_expr("node")))
        .distinct()
    )
    centre_sets = sets.selectExpr("node AS centre", "shingles AS centre_shingles")
    salted_centres = replicate_per_salt(
        pairs.groupBy("centre")
        .agg(*aliased_columns(salts=SALT_MASK_AGG))
        .join(centre_sets, "centre")
    )
    intersection_size = "size(array_intersect(shingles, centre_shingles))"
    total_size = "size(shingles) + size(centre_shingles)"
    pair_sets = pairs.join(sets, "node").join(salted_centres, ["centre", "salt"])
    return pair_sets.where(
        _meets_jaccard_threshold(threshold, intersection_size, total_size)
    ).select("node", "centre")


def verify_remaining_edges(
    members: DataFrame,
    sets: DataFrame,
    components: DataFrame,
    threshold: Fraction,
    tile_shingles: int,
) -> DataFrame:
    """Return edges between the roots of `components` that cover every match not already implied by step 1."""
    members = _multi_component_bucket_members(members, components)
    sets = store(sets.join(members, "node", "left_semi"))
    candidates = _prune_candidates(members, sets, threshold)
    weight = f"size + {SET_WEIGHT}L"
    tiled = join_group_summary(
        candidates,
        "bucket",
        "node",
        lambda buckets: buckets.where("is_split"),
        is_split="min(root) != max(root)",
        n_rows=f"ceil(sum(if(is_outsider, {weight}, 0)) / {tile_shingles})",
        n_columns=f"ceil(sum({weight}) / {tile_shingles})",
    )
    tile_struct = "named_struct('tile_row', {}, 'tile_column', {}, 'is_row', {})".format
    column_tiles = f"transform(sequence(0L, n_rows - 1), i -> {tile_struct('i', 'pmod(xxhash64(node), n_columns)', 'false')})"
    row_tiles = f"transform(sequence(0L, n_columns - 1), j -> {tile_struct('pmod(xxhash64(node), n_rows)', 'j', 'true')})"
    tile_assignments = (
        f"inline(if(is_outsider, {column_tiles} || {row_tiles}, {column_tiles}))"
    )
    return (
        tiled.join(sets, "node")
        .selectExpr("bucket", "root", "shingles", tile_assignments)
        .groupBy("bucket", "tile_row", "tile_column")
        .applyInArrow(
            lambda tile: _verify_tile_edges(tile, threshold), "node binary, root binary"
        )
    )


def intersection_sizes(rows: Ragged, columns: Ragged) -> np.ndarray:
    """Compute the intersection size of every row set with every column set by multiplying incidence matrices."""
    shared = pa.array(rows.values).unique()
    shared = shared.filter(pc.is_in(shared, pa.array(columns.values)))

    def iter_incidence_blocks(sets: Ragged) -> Iterator[np.ndarray]:
        shingle_indices = (
            pc.index_in(pa.array(sets.values), shared).fill_null(-1).to_numpy()
        )
        order = np.argsort(shingle_indices)
        shingle_indices = shingle_indices[order]
        set_indices = sets.owners()[order]
        for start in range(0, len(shared), COLUMN_BATCH_SIZE):
            batch = slice(
                *np.searchsorted(shingle_indices, [start, start + COLUMN_BATCH_SIZE])
            )
            matrix = np.zeros(
                (len(sets), min(COLUMN_BATCH_SIZE, len(shared) - start)), np.float32
            )
            matrix[set_indices[batch], shingle_indices[batch] - start] = 1
            yield matrix

    counts = np.zeros((len(rows), len(columns)), np.int64)
    for left, right in zip(iter_incidence_blocks(rows), iter_incidence_blocks(columns)):
        counts += (left @ right.T).astype(np.int64)
    return counts


def _meets_jaccard_threshold(
    threshold: Fraction, intersection_size: str, total_size: str
) -> str:
    """Build a SQL predicate for Jaccard >= `threshold` in integer arithmetic. `total_size` is |A| + |B|."""
    return f"{threshold.numerator + threshold.denominator}L * ({intersection_size}) >= {threshold.numerator}L * ({total_size})"


def _multi_component_bucket_members(
    members: DataFrame, components: DataFrame
) -> DataFrame:
    """Return members of buckets with multiple components. `is_outsider` flags those outside the bucket's largest."""
    member_roots = store(
        members.join(components, "node", "left").select(
            "bucket",
            "node",
            "size",
            *aliased_columns(root="coalesce(root, node)", salt=salt_expr("node")),
        )
    )
    multi_component_buckets = (
        member_roots.groupBy("bucket", "root")
        .agg(*aliased_columns(n="count(*)", smallest="min(size)", salts=SALT_MASK_AGG))
        .groupBy("bucket")
        .agg(
            *aliased_columns(
                roots="count(*)",
                main="max(struct(n, root))",
                smallest="min(smallest)",
                salts="bit_or(salts)",
            )
        )
        .where("roots > 1")
    )
    joined = member_roots.join(
        replicate_per_salt(multi_component_buckets), ["bucket", "salt"]
    )
    return store(
        joined.selectExpr(
            "bucket",
            "node",
            "size",
            "root",
            "smallest",
            "root != main.root AS is_outsider",
        )
    )


def _prune_candidates(
    members: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Drop members that would miss the threshold even if their bucket's smallest set had all their shared shingles."""
    unshared_counts = (
        sets.selectExpr("node", "explode(shingles) AS shingle")
        .groupBy("shingle")
        .agg(*aliased_columns(n_sets="count(*)", node="min(node)"))
        .where("n_sets = 1")
        .groupBy("node")
        .agg(*aliased_columns(n_private="count(*)"))
    )
    can_meet_threshold = _meets_jaccard_threshold(
        threshold, "size - coalesce(n_private, 0)", "size + smallest"
    )
    return store(
        members.join(unshared_counts, "node", "left")
        .where(can_meet_threshold)
        .drop("smallest", "n_private")
    )


def _verify_tile_edges(tile: pa.Table, threshold: Fraction) -> pa.Table:
    sides = tile.filter(tile["is_row"]), tile.filter(pc.invert(tile["is_row"]))
    rows, columns = (
        Ragged.of_lists(side["shingles"].combine_chunks()) for side in sides
    )
    min_scaled_overlap = threshold.numerator * np.add.outer(
        rows.lengths, columns.lengths
    )
    matches = np.nonzero(
        (threshold.numerator + threshold.denominator)
        * intersection_sizes(rows, columns)
        >= min_scaled_overlap
    )
    return pa.table(
        local_connected_components(
            *(
                side["root"].combine_chunks().take(indices)
                for side, indices in zip(sides, matches)
            )
        )
    )

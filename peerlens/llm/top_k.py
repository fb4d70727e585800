"""Exact top-k search by inner product, with the three-phase uniform threshold method (TPUT; Cao and Wang, 2004).

An inner product is a sum of partial scores, one for each slice of the dimensions, and each slice of each block of
rows produces a local score list. Blocks are ordered by descending L2 norm.

1. The first few (seed) blocks are scored in full. Their k-th best total is a safe cutoff: a lower bound on the true
   k-th best score.
2. The cutoff is sent to the remaining blocks, pruning those whose norms are too small to reach it. A row can reach it
   only if one of its m partial scores reaches cutoff / m, so each list reports just those entries, and a list whose
   norm bound is below that threshold is not computed. Rows whose upper bound is below the cutoff are pruned.
3. The missing partial scores of the remaining rows are computed, and totals that reach the cutoff are ranked.

All slices of a block are processed in one task, so phases 2 and 3 need no shuffle between them. No partial score is
computed twice, and no pair of blocks is compared twice.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerlens.functions.expressions import is_finite, literal, aliased_columns
from peerlens.llm.arrays import Ragged, expand_ranges, run_offsets
from peerlens.llm.frames import quoted, store

LEAST_SCORE, GREATEST_SCORE = -(2**63), 2**63 - 1
# Norms have floating-point rounding error, so bounds derived from them are widened by this factor.
ROUNDING_MARGIN = 1 + 1e-9
MAX_SCORES_PER_TILE = 1 << 20
LOOKUP_BATCH_SIZE = 1 << 14

CANDIDATE_SCHEMA = "query_block long, slot long, query_id long, query_length double, vec_id long, score long, fits boolean"
Entries = tuple[np.ndarray, np.ndarray, np.ndarray]


def quantize(vector: str, scale: int) -> str:
    """Build SQL for element-wise floor(scale * x): null if any x is null or non-finite, an error on 64-bit overflow."""
    scaled = f"double(x) * {scale}"
    component = f"if(abs({scaled}) < {literal(2.0**63)}, floor({scaled}), raise_error('A component exceeds 64 bits.'))"
    return f"if(forall({vector}, x -> ({is_finite('x')}) IS TRUE), transform({vector}, x -> {component}), NULL)"


def top_k_inner_products(
    rows: DataFrame,
    queries: DataFrame,
    k: int = 20,
    slices: int = 2,
    block_size: int = 8192,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    work: Accumulator | None = None,
) -> DataFrame:
    """Return each query's top `k` rows as `query_id`, `rank`, `vec_id` and `score`. Ids and components are integers.

    Rows with the query's own id are excluded, ties go to the smaller id, and a query with fewer than `k` candidates
    returns them all. Rows and queries are skipped if the id, the vector or a component is null. Vectors of any length
    are scored exactly, and an error is raised only if a score to be returned exceeds 64 bits. Shorter vectors are
    zero-padded. Neither rows nor queries are deduplicated. Empty input gives an empty result, and other columns are
    ignored. The `work` accumulator counts the partial scores computed.
    """
    if min(k, slices, block_size) < 1:
        raise ValueError("k, slices and block_size must be positive.")
    row_blocks, n_row_blocks = _build_vector_blocks(
        rows, id_col, vector_col, block_size, "row"
    )
    query_blocks, n_query_blocks = _build_vector_blocks(
        queries, id_col, vector_col, block_size, "query"
    )
    n_tasks = min(
        n_row_blocks * n_query_blocks,
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )

    def search(
        blocks: DataFrame,
        bounded_queries: DataFrame,
        phase: Callable[[Tile, int], Entries],
    ) -> DataFrame:
        pairs = _prune_block_pairs(blocks, bounded_queries, n_tasks)
        return pairs.mapInArrow(
            lambda batches: _search_block_pairs(batches, phase, k, slices, work),
            CANDIDATE_SCHEMA,
        )

    def keep_top_k(candidates: DataFrame) -> DataFrame:
        rank_sql = "row_number() OVER (PARTITION BY query_block, slot ORDER BY score DESC, vec_id)"
        return candidates.select("*", *aliased_columns(rank=rank_sql)).where(
            f"rank <= {k}"
        )

    is_seed = F.col("row_block") < math.ceil(math.sqrt(n_row_blocks))
    unbounded = query_blocks.selectExpr(
        "*", "CAST(NULL AS map<long, long>) AS cutoffs", "0D AS needed_length"
    )
    seed_top_k = store(
        keep_top_k(search(row_blocks.where(is_seed), unbounded, Tile.gather))
    )
    bounds = aliased_columns(
        cutoffs="map_from_entries(collect_list(struct(slot, score)))",
        needed_length=f"min(coalesce(try_divide(score, query_length * {literal(ROUNDING_MARGIN)}), 0))",
    )
    cutoffs = store(seed_top_k.where(f"rank = {k}").groupBy("query_block").agg(*bounds))
    bounded = query_blocks.join(cutoffs, "query_block", "left")
    bounded = bounded.withColumn(
        "needed_length", F.expr("if(size(cutoffs) = size(query_ids), needed_length, 0)")
    )
    top_k = keep_top_k(
        seed_top_k.drop("rank").union(
            search(row_blocks.where(~is_seed), bounded, Tile.resolve)
        )
    )
    score_sql = "if(fits, score, raise_error('A score exceeds 64 bits.')) AS score"
    return top_k.selectExpr("query_id", "rank", "vec_id", score_sql)


@dataclass
class Tile:
    """A query batch and a row block, each as one matrix per slice. `longest` holds each slice's maximum row norm."""

    queries: list[np.ndarray]
    rows: list[np.ndarray]
    longest: list[float]
    query_ids: np.ndarray
    row_ids: np.ndarray
    cutoffs: np.ndarray
    scores_computed: int = 0

    def gather(self, k: int) -> Entries:
        """Phase 1: score every query-row pair and return each query's top `k`."""
        totals = sum(
            self._score_lists(slice_idx, slice(None))
            for slice_idx in range(len(self.rows))
        )
        is_self_match = self.query_ids[:, None] == self.row_ids
        kth = max(len(self.row_ids) - k - int(is_self_match.sum(axis=1).max()), 0)
        query_idx, row_idx = np.nonzero(
            totals >= np.partition(totals, kth)[:, kth, None]
        )
        return self._best(query_idx, row_idx, totals[query_idx, row_idx], k)

    def resolve(self, k: int) -> Entries:
        """Phases 2 and 3: prune by the uniform threshold, then return the top `k` totals that reach each cutoff."""
        threshold = -(-self.cutoffs // len(self.rows))
        score_lists = []
        # An unreported partial score is below the threshold, so threshold - 1 is its upper bound.
        upper_bound = np.repeat(
            (threshold[:, None] - 1) * len(self.rows), len(self.row_ids), axis=1
        )
        for slice_idx, max_norm in enumerate(self.longest):
            is_active = (
                _l2_norms(self.queries[slice_idx]) * max_norm * ROUNDING_MARGIN
                >= threshold
            )
            score_lists.append((is_active, self._score_lists(slice_idx, is_active)))
            upper_bound[is_active] += np.maximum(
                score_lists[-1][1] - threshold[is_active, None] + 1, 0
            )
        query_idx, row_idx = np.nonzero(upper_bound >= self.cutoffs[:, None])
        totals = np.zeros(len(query_idx), self.cutoffs.dtype)
        for slice_idx, (is_active, scores) in enumerate(score_lists):
            is_scored = is_active[query_idx]
            totals[is_scored] += scores[
                (np.cumsum(is_active) - 1)[query_idx[is_scored]], row_idx[is_scored]
            ]
            totals[~is_scored] += self._look_up(
                slice_idx, query_idx[~is_scored], row_idx[~is_scored]
            )
        meets_cutoff = totals >= self.cutoffs[query_idx]
        return self._best(
            query_idx[meets_cutoff], row_idx[meets_cutoff], totals[meets_cutoff], k
        )

    def _score_lists(
        self, slice_idx: int, query_selector: np.ndarray | slice
    ) -> np.ndarray:
        scores = self.queries[slice_idx][query_selector] @ self.rows[slice_idx].T
        self.scores_computed += scores.size
        return scores

    def _look_up(
        self, slice_idx: int, query_idx: np.ndarray, row_idx: np.ndarray
    ) -> np.ndarray:
        scores = np.zeros(len(query_idx), self.cutoffs.dtype)
        for start in range(0, len(query_idx), LOOKUP_BATCH_SIZE):
            batch = slice(start, start + LOOKUP_BATCH_SIZE)
            scores[batch] = (
                self.queries[slice_idx][query_idx[batch]]
                * self.rows[slice_idx][row_idx[batch]]
            ).sum(axis=1)
        self.scores_computed += len(query_idx)
        return scores

    def _best(
        self, query_idx: np.ndarray, row_idx: np.ndarray, totals: np.ndarray, k: int
    ) -> Entries:
        """Return each query's top `k` entries, excluding self-matches."""
        order = np.lexsort(
            (
                self.row_ids[row_idx],
                -np.unique(totals, return_inverse=True)[1],
                query_idx,
            )
        )
        order = order[self.row_ids[row_idx[order]] != self.query_ids[query_idx[order]]]
        offsets = run_offsets(query_idx[order])
        top_k = order[expand_ranges(offsets[:-1], np.minimum(np.diff(offsets), k))]
        return query_idx[top_k], row_idx[top_k], totals[top_k]


def _build_vector_blocks(
    df: DataFrame, id_col: str, vector_col: str, block_size: int, side: str
) -> tuple[DataFrame, int]:
    """Pack valid vectors into one row per block, numbered by descending norm. Return the blocks and their count."""
    typed = df.select(
        *aliased_columns(
            id=f"bigint({quoted(id_col)})",
            vector=f"CAST({quoted(vector_col)} AS array<long>)",
        )
    )
    norm_sql = "sqrt(aggregate(vector, 0D, (total, x) -> total + double(x) * x))"
    # The row number is a tiebreaker that lets range partitioning split duplicate rows across blocks.
    valid = store(
        typed.select(
            "*",
            *aliased_columns(length=norm_sql, number="monotonically_increasing_id()"),
        )
    ).dropna()
    n_blocks = max(math.ceil(valid.count() / block_size), 1)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if batch_list := list(batches):
            block_ids, norms, *data_columns = pa.concat_batches(batch_list).columns
            list_columns = [
                pa.ListArray.from_arrays([0, len(block_ids)], column)
                for column in data_columns
            ]
            max_norm = pa.array([norms.to_numpy().max()])
            yield pa.record_batch(
                [block_ids[:1], max_norm, *list_columns],
                ["block", "longest", "ids", "vectors"],
            )

    partitioned = valid.repartitionByRange(n_blocks, F.desc("length"), "number")
    with_block_ids = partitioned.selectExpr(
        "spark_partition_id() AS block", "length", "id", "vector"
    )
    schema = f"{side}_block int, {side}_longest double, {side}_ids array<long>, {side}_vectors array<array<long>>"
    return store(with_block_ids.mapInArrow(pack_partition, schema)), n_blocks


def _prune_block_pairs(
    row_blocks: DataFrame, query_blocks: DataFrame, n_tasks: int
) -> DataFrame:
    """Join the block pairs whose maximum row norm is large enough for some query. Pruned pairs are never shuffled."""
    join_keys = ["row_block", "query_block"]

    def replicate(
        blocks: DataFrame,
        others: DataFrame,
        other_key: str,
        norm_col: str,
        predicate: str,
    ) -> DataFrame:
        other_norms = others.selectExpr(
            f"collect_list(struct({other_key} AS number, {norm_col} AS figure))"
        ).scalar()
        matches_sql = (
            f"explode(filter(listing, other -> {predicate}).number) AS {other_key}"
        )
        replicated = blocks.withColumn("listing", other_norms).selectExpr(
            "* EXCEPT (listing)", matches_sql
        )
        return replicated.repartition(n_tasks, *join_keys)

    left = replicate(
        row_blocks,
        query_blocks,
        "query_block",
        "needed_length",
        "row_longest >= other.figure",
    )
    right = replicate(
        query_blocks,
        row_blocks,
        "row_block",
        "row_longest",
        "other.figure >= needed_length",
    )
    return left.join(right.hint("merge"), join_keys)


def _search_block_pairs(
    batches: Iterator[pa.RecordBatch],
    phase: Callable,
    k: int,
    slices: int,
    work: Accumulator | None,
) -> Iterator[pa.RecordBatch]:
    for pair in (pair for batch in batches for pair in batch.to_struct_array()):
        query_ids, row_ids = (
            pair[name].values.to_numpy() for name in ("query_ids", "row_ids")
        )
        vectors = [
            Ragged.of_lists(pair[name].values)
            for name in ("query_vectors", "row_vectors")
        ]
        queries, rows, cutoffs = _cast_to_exact_dtype(
            *vectors, dict(pair["cutoffs"].as_py() or [])
        )
        slice_bounds = list(
            pairwise(np.linspace(0, rows.shape[1], slices + 1).astype(int))
        )
        row_slices = [
            np.ascontiguousarray(rows[:, start:stop]) for start, stop in slice_bounds
        ]
        max_norms = [_l2_norms(row_slice).max() for row_slice in row_slices]
        query_norms = _l2_norms(queries)
        queries_per_tile = max(MAX_SCORES_PER_TILE // len(row_ids), 1)
        for offset in range(0, len(query_ids), queries_per_tile):
            query_range = slice(offset, offset + queries_per_tile)
            query_slices = [
                queries[query_range, start:stop] for start, stop in slice_bounds
            ]
            tile = Tile(
                query_slices,
                row_slices,
                max_norms,
                query_ids[query_range],
                row_ids,
                cutoffs[query_range],
            )
            query_idx, row_idx, totals = phase(tile, k)
            if work is not None:
                work.add(tile.scores_computed)
            block_ids = np.full(len(query_idx), pair["query_block"].as_py())
            slots = offset + query_idx
            scores = np.clip(totals, LEAST_SCORE, GREATEST_SCORE).astype(np.int64)
            columns = [
                block_ids,
                slots,
                query_ids[slots],
                query_norms[slots],
                row_ids[row_idx],
                scores,
                scores == totals,
            ]
            yield pa.record_batch(
                columns, [field.split()[0] for field in CANDIDATE_SCHEMA.split(", ")]
            )


def _cast_to_exact_dtype(
    queries: Ragged, rows: Ragged, cutoffs: dict[int, int]
) -> Iterator[np.ndarray]:
    """Yield query and row matrices padded to equal width, then the per-query cutoffs, in the fastest exact dtype."""
    width = int(max(queries.lengths.max(), rows.lengths.max()))
    max_abs = (
        max(int(side.values.max(initial=1)), -int(side.values.min(initial=0)))
        for side in (queries, rows)
    )
    limit = width * math.prod(max_abs) + 1
    # An upper bound sums several score-sized values, so leave a few bits of headroom.
    exact_dtype = np.float64 if limit < 2**50 else np.int64 if limit < 2**60 else object
    for vectors in (queries, rows):
        matrix = np.zeros((len(vectors), width), np.int64)
        matrix[np.arange(width) < vectors.lengths[:, None]] = vectors.values
        yield matrix.astype(exact_dtype)
    raw_cutoffs = (cutoffs.get(slot, LEAST_SCORE) for slot in range(len(queries)))
    yield np.array(
        [
            -limit if x == LEAST_SCORE else min(max(x, -limit), limit)
            for x in raw_cutoffs
        ],
        exact_dtype,
    )


def _l2_norms(vectors: np.ndarray) -> np.ndarray:
    return np.linalg.norm(vectors.astype(np.float64), axis=1)

"""MinHash near-duplicate detection: sketching, LSH banding, exact Jaccard verification and connected components.

Documents with the same shingle set are first collapsed into one node, so exact duplicates need no comparisons.
"""

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerlens.functions.expressions import aliased_columns
from peerlens.llm.arrays import Ragged
from peerlens.llm.frames import (
    join_results,
    map_texts,
    quoted,
    row_key,
    unique_column_name,
    store,
    workspace,
)
from peerlens.llm.near.components import connected_components
from peerlens.llm.near.sketch import band_hashes, shingle_sets, similarity_sketches
from peerlens.llm.near.verification import verify_centre_edges, verify_remaining_edges
from peerlens.operators.salting import (
    SALT_MASK_AGG,
    join_group_summary,
    replicate_per_salt,
    salt_expr,
)
from peerlens.session import using_settings

# When the join keys fit in a Spark runtime Bloom filter, non-matching texts are dropped before the shuffle.
BLOOM_FILTER_SETTINGS = {
    "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": "0",
    "spark.sql.optimizer.runtime.bloomFilter.creationSideThreshold": "128m",
}


@dataclass(frozen=True)
class NearDuplicateConfig:
    """Settings for near-duplicate detection.

    Two texts match if the Jaccard similarity of their word shingle sets is at least `similarity`. The number of LSH
    bands, each with `band_width` coordinates, is chosen so that the false negative rate at that threshold is about
    `miss_rate`; it is far lower for more similar pairs. `tile_shingles` bounds memory per task and does not affect
    the result.
    """

    similarity: float = 0.8
    shingle_words: int = 5
    band_width: int = 5
    miss_rate: float = 1e-6
    tile_shingles: int = 500_000

    def __post_init__(self) -> None:
        if not (
            0 < self.similarity <= 1
            and 0 < self.miss_rate < 1
            and min(self.shingle_words, self.band_width) > 0
        ):
            raise ValueError(
                "Give a similarity in (0, 1], a miss rate in (0, 1), and positive widths."
            )
        if self.bands * self.band_width > 4096:
            raise ValueError(
                "The sketch would have over 4096 coordinates; use narrower bands for this similarity."
            )

    @property
    def threshold(self) -> Fraction:
        return Fraction(self.similarity).limit_denominator(10**6)

    @property
    def bands(self) -> int:
        band_miss_probability = 1 - self.similarity**self.band_width
        return (
            math.ceil(math.log(self.miss_rate, band_miss_probability))
            if band_miss_probability
            else 1
        )


def group_near_duplicates(
    docs: DataFrame,
    nearness: NearDuplicateConfig = NearDuplicateConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add `n_shingles`, `component_id` (the minimum id in the connected component) and `kept` (the row has that id).

    Text is split on ASCII whitespace and A-Z is lowercased. A text shorter than the shingle width yields one shingle.
    A null or blank text yields none, matches nothing and is kept. Long texts are not truncated.

    Duplicate rows are preserved and get the same result; rows that share only an id are evaluated independently.
    Null ids sort last. Empty input returns an empty DataFrame. Added columns replace input columns of the same name.
    """
    groups = _get_duplicate_groups(docs, nearness, id_col, text_col).selectExpr(
        "row_key",
        "bigint(size) AS n_shingles",
        "keeper.id AS component_id",
        "id <=> keeper.id AS kept",
    )
    return join_results(docs, groups, row_key(id_col, text_col))


def drop_near_duplicates(
    docs: DataFrame,
    nearness: NearDuplicateConfig = NearDuplicateConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one row with the minimum id from each `group_near_duplicates` group, with columns unchanged.

    Ties between different texts with that id are broken deterministically by a hash of id and text. Among rows with
    the same id and text, an arbitrary one is kept.
    """
    key_col = unique_column_name(docs, "row_key")
    representatives = _get_duplicate_groups(docs, nearness, id_col, text_col).where(
        "row_key = keeper.row_key"
    )
    keyed_docs = docs.withColumn(
        key_col, F.expr(row_key(id_col, text_col))
    ).dropDuplicates([key_col])
    return keyed_docs.join(
        representatives.select(F.col("row_key").alias(key_col)), key_col, "left_semi"
    ).drop(key_col)


def _get_duplicate_groups(
    docs: DataFrame, nearness: NearDuplicateConfig, id_col: str, text_col: str
) -> DataFrame:
    """Return each distinct `row_key` with its `id`, shingle set `size` and group representative.

    The `keeper` struct holds the representative's `id` and `row_key`.
    """
    texts = docs.select(
        *aliased_columns(
            text=quoted(text_col), row_key=row_key(id_col, text_col), id=quoted(id_col)
        )
    )
    with workspace() as store_result:
        return store_result(_compute_duplicate_groups(texts, nearness))


def _compute_duplicate_groups(
    texts: DataFrame, nearness: NearDuplicateConfig
) -> DataFrame:
    sketches = store(_compute_sketches(texts, nearness)).select(
        "*",
        *aliased_columns(
            salt=salt_expr("row_key"), own="struct(id IS NULL AS is_last, id, row_key)"
        ),
    )
    by_node = sketches.where("size > 0").groupBy("node", "size")
    members = _bucket_members(by_node.agg(*aliased_columns(bands="any_value(bands)")))
    nodes = store(by_node.agg(*aliased_columns(first="min(own)", salts=SALT_MASK_AGG)))
    sets = _recompute_shingle_sets(
        texts, nodes.join(members, "node", "left_semi"), nearness
    )

    initial_components = connected_components(
        verify_centre_edges(members, sets, nearness.threshold)
    )
    remaining_edges = verify_remaining_edges(
        members, sets, initial_components, nearness.threshold, nearness.tile_shingles
    )
    node_roots = nodes.join(
        connected_components(initial_components.union(remaining_edges)), "node", "left"
    ).selectExpr("node", "first", "salts AS row_salts", "coalesce(root, node) AS root")
    representatives = join_group_summary(
        node_roots, "root", "node", keeper="min(first)"
    )
    representatives = replicate_per_salt(
        representatives.selectExpr("node", "keeper", "row_salts AS salts")
    )
    grouped = sketches.join(representatives, ["node", "salt"], "left")
    return grouped.selectExpr(
        "row_key", "id", "size", "coalesce(keeper, own) AS keeper"
    ).distinct()


def _compute_sketches(texts: DataFrame, nearness: NearDuplicateConfig) -> DataFrame:
    """Compute each row's shingle set digest (`node`), set `size` and LSH band hashes (`bands`)."""

    def sketch_batch(column: pa.Array) -> list[pa.Array]:
        sets = shingle_sets(column, nearness.shingle_words)
        bands = band_hashes(
            similarity_sketches(sets, nearness.bands * nearness.band_width),
            nearness.bands,
        )
        return [
            pa.array(
                [xxhash.xxh3_128_digest(sets[row]) for row in range(len(sets))],
                pa.binary(),
            ),
            pa.array(sets.lengths, pa.int32()),
            Ragged(
                bands.view(np.int64).ravel(), np.arange(len(sets) + 1) * nearness.bands
            ).to_lists(),
        ]

    return map_texts(
        texts,
        ["text"],
        sketch_batch,
        "node binary, size int, bands array<long>",
        ["row_key", "id"],
    )


def _bucket_members(nodes: DataFrame) -> DataFrame:
    """Return the members of LSH buckets with multiple nodes. `company` is the total size of a node's such buckets."""
    memberships = nodes.selectExpr("node", "size", "explode(bands) AS bucket")
    candidates = join_group_summary(
        memberships,
        "bucket",
        "node",
        lambda buckets: buckets.where("n > 1"),
        n="count(*)",
    )
    return store(
        candidates.selectExpr(
            "bucket", "node", "size", "sum(n) OVER (PARTITION BY node) AS company"
        )
    )


def _recompute_shingle_sets(
    texts: DataFrame, nodes: DataFrame, nearness: NearDuplicateConfig
) -> DataFrame:
    """Recompute `shingles` for the given nodes from one text each, which is cheaper than storing every set."""

    def shingle_batch(column: pa.Array) -> list[pa.Array]:
        sets = shingle_sets(column, nearness.shingle_words)
        return [Ragged(sets.values.view(np.int64), sets.offsets).to_lists()]

    # Spark only builds a runtime Bloom filter from a join side that has its own filter predicate.
    node_keys = store(nodes.select("node", "size", "first.row_key")).where("size > 0")
    node_texts = texts.join(node_keys, "row_key").dropDuplicates(["row_key", "node"])
    with using_settings(texts.sparkSession, BLOOM_FILTER_SETTINGS):
        return store(
            map_texts(
                node_texts, ["text"], shingle_batch, "shingles array<long>", ["node"]
            )
        )

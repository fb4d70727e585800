"""Exact deduplication using content-defined chunking, in pure Spark SQL.

1. Split each text at content-defined boundaries, so identical passages produce identical chunks regardless of their
   offset, and chunk size is bounded regardless of text length.
2. Deduplicate the chunks by their bytes. A chunk's identifier is its fingerprint, plus a variant number if that
   fingerprint collides. Equal identifiers therefore guarantee equal chunks.
3. Build each text's manifest, the list of its chunk identifiers. Texts are equal if and only if their manifests are.

Full texts are never shuffled, and each task shuffles a distinct chunk only once, however many copies it holds.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerlens.functions.expressions import literal, aliased_columns, over
from peerlens.llm.frames import (
    compute_once,
    exclude_columns,
    fast_ascii_lower,
    quoted,
    row_key,
    unique_column_name,
    store,
    materialize_lookup,
    workspace,
)
from peerlens.operators.salting import join_group_summary, salt_expr

RESULT_COLUMNS = ("keep_id", "group_size", "kept", "text_sha256")

# A chunk can end after a full stop, a line feed, or 512 characters without either.
PHRASE_PATTERN = literal(r"[^.\n。]{1,512}+[.\n。]?|[.\n。]")


@dataclass(frozen=True)
class ChunkingConfig:
    """Target chunk size (`mean_bytes`) and phrase limit per chunk (`max_phrases`). No setting affects the result."""

    mean_bytes: int = 1024
    max_phrases: int = 64
    fingerprint_bits: int = 64

    def __post_init__(self) -> None:
        if (
            min(self.mean_bytes, self.max_phrases) < 1
            or not 1 <= self.fingerprint_bits <= 64
        ):
            raise ValueError(
                "Give positive chunk sizes, and fingerprints of 1 to 64 bits."
            )

    def cut(self, texts: DataFrame) -> DataFrame:
        """Split `text`, which must not be null, into a new `chunks` column. An empty text yields one empty chunk.

        Each phrase's own hash determines whether it ends a chunk, with a probability that grows with its length.
        """
        with_phrases = compute_once(
            texts, phrases=f"regexp_extract_all(text, {PHRASE_PATTERN}, 0)"
        )
        is_boundary = f"pmod(xxhash64(phrase), {self.mean_bytes}) < octet_length(phrase) AND i + 1 < size(phrases)"
        boundaries = f"array_compact(transform(phrases, (phrase, i) -> if({is_boundary}, i + 1, NULL)))"
        with_boundaries = compute_once(
            with_phrases, cuts=f"concat(array(0), {boundaries}, array(size(phrases)))"
        )
        starts = f"sequence(cuts[i], greatest(stop - 1, 0), {self.max_phrases})"
        chunk = f"array_join(slice(phrases, start + 1, least(stop - start, {self.max_phrases})), '')"
        chunks = f"flatten(transform(slice(cuts, 2, size(cuts)), (stop, i) -> transform({starts}, start -> {chunk})))"
        return compute_once(with_boundaries, chunks=chunks).drop("phrases", "cuts")

    def fingerprint(self, chunk: str) -> str:
        return f"shiftright(xxhash64({chunk}), {64 - self.fingerprint_bits})"


def group_exact_duplicates(
    docs: DataFrame,
    ignore_case: bool = True,
    chunking: ChunkingConfig = ChunkingConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Return the `keep` columns (default: the id), `keep_id`, `group_size`, `kept` and `text_sha256` for each row.

    Rows are grouped by identical text. With `ignore_case`, ASCII letters are lowercased before comparing and hashing.
    Exactly one row per group is marked `kept`: the one with the largest id, which is the group's `keep_id`.

    Null text is treated as empty, and long texts are not truncated. Null ids rank lowest. Duplicate rows are all
    counted and returned; ties on the largest id are broken arbitrarily. Empty input produces empty output. Result
    columns replace `keep` columns of the same name.
    """
    keep_cols = exclude_columns([id_col] if keep is None else keep, RESULT_COLUMNS)
    aliases = {f"label_{i}": quoted(name) for i, name in enumerate(keep_cols)}
    text_expr = f"coalesce({quoted(text_col)}, '')"
    columns = aliased_columns(
        row_key=row_key(id_col, text_col),
        id=quoted(id_col),
        original=text_expr,
        **aliases,
    )
    texts = compute_once(
        docs.select(*columns),
        text=fast_ascii_lower("original") if ignore_case else "original",
    )
    with workspace() as store_result:
        manifests = _build_chunk_manifests(
            chunking.cut(texts.drop("original")), chunking
        )
        grouped = join_group_summary(
            manifests,
            "recipe",
            "row",
            keeper="max(struct(id, row))",
            group_size="count(*)",
        )
        result_exprs = (
            "keeper.id AS keep_id",
            "group_size",
            "row = keeper.row AS kept",
            "text_sha256",
        )
        return store_result(grouped.selectExpr(*aliases, *result_exprs)).toDF(
            *keep_cols, *RESULT_COLUMNS
        )


def drop_exact_duplicates(
    docs: DataFrame,
    ignore_case: bool = True,
    chunking: ChunkingConfig = ChunkingConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one copy of each row that `group_exact_duplicates` marks as kept, with its columns unchanged."""
    key = unique_column_name(docs, "row_key")
    keyed = docs.withColumn(key, F.expr(row_key(id_col, text_col)))
    retained = group_exact_duplicates(
        keyed, ignore_case, chunking, id_col, text_col, keep=[key]
    ).where("kept")
    return (
        keyed.dropDuplicates([key])
        .join(retained.select(key).hint("merge"), key, "left_semi")
        .drop(key)
    )


def _build_chunk_manifests(chunked: DataFrame, chunking: ChunkingConfig) -> DataFrame:
    """Replace `text` and `chunks` with a unique `row` id, the chunk manifest (`recipe`) and `text_sha256`.

    A manifest holds the chunk `fingerprints`, plus `variants` to disambiguate any chunks whose fingerprints collide.
    """
    hashed = store(
        chunked.selectExpr(
            "* EXCEPT (text, chunks)",
            "monotonically_increasing_id() AS row",
            "sha2(text, 256) AS text_sha256",
            f"transform(chunks, chunk -> {chunking.fingerprint('chunk')}) AS fingerprints",
        )
    )
    chunks = chunked.selectExpr("row_key", "posexplode(chunks) AS (position, chunk)")
    chunks = chunks.withColumn("fingerprint", F.expr(chunking.fingerprint("chunk")))
    distinct_chunks = chunks.select("fingerprint", "chunk").distinct()
    collisions = store(
        distinct_chunks.groupBy("fingerprint").count().where("count > 1")
    )
    if collisions.isEmpty():
        return hashed.selectExpr(
            "* EXCEPT (fingerprints)", "struct(fingerprints) AS recipe"
        )
    resolved = hashed.join(
        materialize_lookup(_resolve_fingerprint_collisions(chunks, collisions)),
        "row_key",
        "left",
    )
    return store(
        resolved.selectExpr(
            "* EXCEPT (fingerprints, variants)",
            "struct(fingerprints, variants) AS recipe",
        )
    )


def _resolve_fingerprint_collisions(
    chunks: DataFrame, collisions: DataFrame
) -> DataFrame:
    """Return the position and variant number of each chunk with a colliding fingerprint, grouped by `row_key`."""
    salted = collisions.selectExpr("fingerprint", "explode(sequence(0, 63)) AS salt")
    chunks = chunks.withColumn("salt", F.expr(salt_expr("row_key", "position")))
    colliding_chunks = store(
        chunks.join(
            materialize_lookup(salted), ["fingerprint", "salt"], "left_semi"
        ).distinct()
    )

    def add_variant_number(df: DataFrame) -> DataFrame:
        return df.selectExpr(
            "*", f"row_number() {over(['rival.fingerprint'], 'rival.chunk')} AS variant"
        )

    keyed = colliding_chunks.selectExpr(
        "row_key", "position", "struct(fingerprint, chunk) AS rival"
    )
    resolved = join_group_summary(keyed, "rival", "row_key", add_variant_number)
    return resolved.groupBy("row_key").agg(
        *aliased_columns(variants="sort_array(collect_list(struct(position, variant)))")
    )

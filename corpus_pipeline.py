"""Corpus preprocessing pipeline: quality filtering, boilerplate removal, deduplication, data mixing and tokenization.

Every stage takes the session, the previous stage's output, and the input table directory. All stages except the last
preserve the input schema and pass extra columns through unchanged, regardless of their names. Any column may be null
and ids may be duplicated. Texts are never truncated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerlens.llm.boilerplate import remove_shared_lines
from peerlens.llm.bpe.codec import compile_tokenizer, encode
from peerlens.llm.frames import WORD_PATTERN, store
from peerlens.llm.near.duplicates import drop_near_duplicates
from peerlens.llm.quality import drop_low_quality_documents
from peerlens.llm.queries import draw_training_mix, read_table, tokenizer_path

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
# Matches the minimum word count in the quality rules.
MIN_REMAINING_WORDS = 20


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null and empty texts. Duplicate rows get the same result."""
    return drop_low_quality_documents(docs)


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many sources, recompute `n_chars`, and drop documents that become too short.

    Identical texts count as one source, so a widely copied document is left for the deduplication stage. When many
    sources have near-duplicates of a text, the copy with the lowest id keeps its lines.
    Null and empty texts pass through unchanged, null sources are not counted, and duplicate rows are preserved.
    """
    stripped = remove_shared_lines(
        _alias_extra_columns(docs), count_copies_once=True, spare_first_copy=True
    )
    stripped = stripped.where(
        f"n_lines_removed = 0 OR regexp_count(text, {WORD_PATTERN}) >= {MIN_REMAINING_WORDS}"
    )
    return _restore_columns(
        stripped.withColumn(
            "n_chars", F.expr("if(n_lines_removed > 0, length(text), n_chars)")
        ),
        docs,
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (similarity threshold 0.8 on five-word shingles), keeping the lowest id in each group.

    Identical rows are deduplicated, and null ids sort last. Null and empty texts never match, so they are kept.
    """
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half of the tokens to match the target proportions of sources, languages and learned topics.

    Null is its own source or language, null and empty texts have no tokens, and duplicate rows are sampled together.
    """
    return _restore_columns(
        draw_training_mix(_alias_extra_columns(docs)).where("sampled"), docs
    )


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and return its id, language, source, token count, token `ids` and a round-trip flag.

    Null and empty texts have no tokens, duplicate rows are preserved, and other columns are dropped.
    """
    hashed_docs = docs.withColumn(
        "text_sha256", F.expr("sha2(coalesce(text, ''), 256)")
    )
    metadata_cols = ["doc_id", "lang", "source"]
    tokenizer = compile_tokenizer(docs, tokenizer_path())
    encoded = encode(
        hashed_docs, tokenizer, with_decoded=True, keep=[*metadata_cols, "text_sha256"]
    )
    return encoded.selectExpr(
        *metadata_cols,
        "n_tokens",
        "ids",
        "sha2(decoded, 256) = text_sha256 AS round_trips",
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", strip_boilerplate),
    ("near_dedup", drop_near_copies),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs


def _safe_column_names(docs: DataFrame) -> list[str]:
    return [
        name if name in DOCUMENT_COLUMNS else f"extra_{i}"
        for i, name in enumerate(docs.columns)
    ]


def _alias_extra_columns(docs: DataFrame) -> DataFrame:
    """Rename extra columns so they cannot collide with an operator's output columns."""
    return docs.toDF(*_safe_column_names(docs))


def _restore_columns(result: DataFrame, docs: DataFrame) -> DataFrame:
    """Select the columns of `docs` from a result derived from `_alias_extra_columns(docs)` and restore their names."""
    return result.select(*_safe_column_names(docs)).toDF(*docs.columns)

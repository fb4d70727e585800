"""Queries that run each corpus operator with its production settings over a full table in a data directory.

For operators that rewrite text, the query returns counts and a SHA-256 digest instead of the text.
"""

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerlens.functions.expressions import literal
from peerlens.llm.boilerplate import remove_shared_lines
from peerlens.llm.bpe.codec import compile_tokenizer, encode
from peerlens.llm.exact_duplicates import group_exact_duplicates
from peerlens.llm.frames import WORD_PATTERN, unique_column_name
from peerlens.llm.language import fit_language_model, predict_language
from peerlens.llm.mixing import MixTarget, mix_to_targets
from peerlens.llm.near.duplicates import NearDuplicateConfig, group_near_duplicates
from peerlens.llm.periodic.runs import collapse_runs, most_repeated_run
from peerlens.llm.quality import score_quality
from peerlens.llm.repeats.byte_strings import remove_earlier_strings
from peerlens.llm.repeats.passages import remove_repeated_passages
from peerlens.llm.spelling.variants import count_words, group_spellings
from peerlens.llm.top_k import quantize, top_k_inner_products
from peerlens.llm.topics import with_topics
from peerlens.llm.urls import classify_urls, keyword_rules, pattern_rules, site_rules
from peerlens.sources.inputs import create_literal_df

# Host, path prefix and verdict.
SITE_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)
# Hostname keywords that indicate gambling, adult and pharmacy spam sites.
BLOCKED_KEYWORDS = (
    "casino",
    "bets",
    "betting",
    "poker",
    "porn",
    "xxx",
    "adult",
    "pills",
    "viagra",
)
# URL patterns for pages that rarely contain prose: ad hosts, account and shop pages, listings and downloads.
BLOCKED_PATTERNS = (
    *("||ads.", "||adserver^", "||tracker."),
    *("/login^", "/signup^", "/cart^", "/checkout^", "/wp-admin/"),
    *("/tag/*/page/", "/feed|", "/sitemap*.xml|", "/*.exe|", "/*.zip|"),
)

# Target 50% English tokens. Upweight small sources and languages, and slightly upweight each language's rare topics.
TRAINING_MIX = (
    MixTarget("source", exponent=0.5),
    MixTarget("lang", {"en": 0.5}, exponent=0.5),
    MixTarget("topic", exponent=0.9),
)

SINGLE_SPACED = f"trim(regexp_replace(text, {literal(r'\s{2,}|[\t-\r]')}, ' '))"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the production vocabulary path in `tokenizer_dir`, defaulting to the TOKENIZER_DIR environment variable."""
    return os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using a Jaccard threshold of 0.85 on five-word shingles."""
    groups = group_near_duplicates(
        read_table(spark, data_dir, "documents"), NearDuplicateConfig(similarity=0.85)
    )
    return groups.select("doc_id", "n_shingles", "component_id", "kept")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 inner products for every twentieth vector, with components floored to multiples of 1/64."""
    vectors = read_table(spark, data_dir, "embeddings").withColumn(
        "embedding", F.expr(quantize("embedding", 64))
    )
    return top_k_inner_products(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic statistics and whether it passes the weighted vote of the quality rules."""
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    scored = score_quality(read_table(spark, data_dir, "documents"), keep=["doc_id"])
    return scored.select(
        "doc_id", *count_cols, "base_failed", "kept", "quality_probability"
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    encoded = encode(
        docs,
        compile_tokenizer(docs, tokenizer_path()),
        packed=True,
        with_decoded=True,
        keep=["doc_id"],
    )
    return encoded.selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page by its longest matching site `rule`, else block on a `keyword` or `pattern`, else allow."""
    sites = site_rules(
        create_literal_df(spark, SITE_RULES, "host string, path string, verdict string")
    )
    keywords = create_literal_df(
        spark,
        [(word, "block") for word in BLOCKED_KEYWORDS],
        "keyword string, verdict string",
    )
    patterns = create_literal_df(
        spark,
        [(pattern, "block") for pattern in BLOCKED_PATTERNS],
        "pattern string, verdict string",
    )
    rules = sites.union(keyword_rules(keywords)).union(pattern_rules(patterns))
    return classify_urls(read_table(spark, data_dir, "pages"), rules).selectExpr(
        "page_id",
        "host",
        "path",
        "if(rule RLIKE '^(keyword|pattern):', NULL, rule) AS rule",
        "verdict",
        "nullif(regexp_extract(rule, '^keyword:(.*)'), '') AS keyword",
        "nullif(regexp_extract(rule, '^pattern:(.*)'), '') AS pattern",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words removed from each document as 35-word repeats, with a digest of the single-spaced remainder."""
    deduplicated = remove_repeated_passages(
        read_table(spark, data_dir, "documents"), window_words=35, keep=["doc_id"]
    )
    return deduplicated.selectExpr(
        "doc_id", "n_words", "n_removed", f"sha2({SINGLE_SPACED}, 256) AS kept_sha256"
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bytes removed from each document as 50-byte repeats of earlier ones, with a digest of the remainder."""
    deduplicated = remove_earlier_strings(
        read_table(spark, data_dir, "documents"), window_bytes=50, keep=["doc_id"]
    )
    return deduplicated.selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "bigint(size(removed_spans)) n_spans",
        "sha2(remaining, 256) AS kept_sha256",
    )


def without_shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text after removing lines that appear in five or more sources."""
    return remove_shared_lines(read_table(spark, data_dir, "documents")).select(
        "doc_id", "text", "n_lines_removed"
    )


def draw_training_mix(docs: DataFrame, without: Sequence[str] = ()) -> DataFrame:
    """Add each document's learned `topic`, token count, and sampling probability and flag under `TRAINING_MIX`.

    Columns in `without` are neither stored nor returned. Excluding the text column does not change the sample.
    """
    hash_col = unique_column_name(docs, "text_hash")
    with_counts = docs.withColumns(
        {
            "n_tokens": F.expr(f"regexp_count(text, {WORD_PATTERN})"),
            hash_col: F.xxhash64("text"),
        }
    )
    labelled = with_topics(with_counts, keep=with_counts.drop(*without).columns)
    return mix_to_targets(
        labelled, TRAINING_MIX, tokens_col="n_tokens", text_col=hash_col
    ).drop(hash_col)


def training_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampling probability and flag for a mix of half the tokens at the target proportions."""
    mixed = draw_training_mix(
        read_table(spark, data_dir, "documents"), without=["text"]
    )
    return mixed.select(
        "doc_id", "source", "lang", "topic", "n_tokens", "keep_probability", "sampled"
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the 25% of documents marked `held_out`."""
    held_out = F.expr("crc32(string(doc_id)) % 4 <=> 2")
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", held_out)
    return predict_language(
        docs,
        fit_language_model(docs.where("NOT held_out")),
        keep=["doc_id", "held_out"],
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, ignoring ASCII case, and which document in it is kept."""
    return group_exact_duplicates(read_table(spark, data_dir, "documents"))


def run_report(docs: DataFrame) -> DataFrame:
    """Return each document's run count and most repeated run, with digests of all runs and of the collapsed text."""
    collapsed = collapse_runs(docs, keep=["doc_id"]).withColumn(
        "best", F.expr(most_repeated_run("runs"))
    )
    serialized_runs = r"array_join(transform(runs, run -> concat_ws(',', run.start, run.length, run.period) || '\n'), '')"
    return collapsed.selectExpr(
        "doc_id",
        "bigint(size(runs)) AS n_runs",
        "best.*",
        "1000 * best.length div best.period AS exponent_milli",
        f"sha2({serialized_runs}, 256) AS runs_sha256",
        f"sha2({SINGLE_SPACED}, 256) AS collapsed_sha256",
    )


def spelling_report(docs: DataFrame) -> DataFrame:
    """Return each repeated word of seven or more letters with its likely canonical spelling."""
    return group_spellings(count_words(docs))

"""Find all pairs of words that are one edit apart, using an equi-join on their PartEnum signatures.

Signatures ignore letter order, so any number of anagrams can share one. An oversized signature bucket is split rather
than truncated or compared pairwise. A single edit leaves one half of a word unchanged, so the words are re-bucketed by
their first half and by their second, recursing on the unmatched half until the buckets are small enough.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerlens.functions.expressions import aliased_columns
from peerlens.llm.frames import store, materialize_lookup, workspace
from peerlens.llm.spelling.signatures import PartEnum
from peerlens.operators.combine import union_all
from peerlens.operators.salting import replicate_per_salt, salt_expr

# Spark's edit distance takes quadratic time, so longer substrings are bisected even in a bucket of only two words.
MAX_COMPARED_LETTERS = 512
# A bucket with more words than this is salted across tasks while it is being bisected.
HOT_BUCKET = 100_000

UNMATCHED_LENGTH_SQL = "length(middle) - int(is_longer)"


def find_single_edit_pairs(
    words: DataFrame, scheme: PartEnum = PartEnum(), max_bucket_size: int = 64
) -> DataFrame:
    """Return each pair of `word`s at an edit distance of exactly 1 once, in columns `one` and `other`.

    Input words must be distinct and non-empty. `max_bucket_size` is the size above which a bucket is split before its
    words are compared pairwise. Neither it nor `scheme` affects the result.
    """
    # Each word is split into a head and tail shared by its whole bucket, and a middle that may still contain the edit.
    entries = scheme.sign(store(scheme.project(words))).selectExpr(
        "signature AS bucket", "is_longer", "'' AS head", "word AS middle", "'' AS tail"
    )
    pair_dfs = []
    while not entries.isEmpty():
        with workspace() as store_result:
            joinable, oversized = _split_by_bucket_size(entries, max_bucket_size)
            pair_dfs.append(store_result(_verified_pairs(joinable)))
            entries = store_result(_bisect_entries(oversized))
    return union_all(pair_dfs or [_verified_pairs(entries)]).distinct()


def _split_by_bucket_size(
    entries: DataFrame, max_bucket_size: int
) -> tuple[DataFrame, DataFrame]:
    """Split entries into those whose bucket can be self-joined directly and those whose bucket must be bisected.

    A bucket with one unmatched letter left is bounded by the alphabet size and cannot be bisected further.
    """
    sizes = entries.groupBy("bucket").agg(
        *aliased_columns(size="count(*)", open=f"max({UNMATCHED_LENGTH_SQL})")
    )
    oversized = store(
        sizes.where(
            f"size > {max_bucket_size} AND open > 1 OR size > 1 AND open > {MAX_COMPARED_LETTERS}"
        )
    )
    hot_keys = materialize_lookup(
        replicate_per_salt(
            oversized.where(f"size > {HOT_BUCKET}").selectExpr("bucket", "-1L AS salts")
        )
    )
    salted = entries.withColumn("salt", F.expr(salt_expr("middle")))
    non_hot = salted.join(hot_keys, ["bucket", "salt"], "left_anti")
    lookup = materialize_lookup(oversized.select("bucket"))
    to_bisect = non_hot.join(lookup, "bucket", "left_semi").unionByName(
        salted.join(hot_keys, ["bucket", "salt"], "left_semi")
    )
    return non_hot.join(lookup, "bucket", "left_anti"), to_bisect


def _verified_pairs(entries: DataFrame) -> DataFrame:
    shorter = entries.where("NOT is_longer").selectExpr(
        "bucket", "head", "tail", "middle AS own"
    )
    return (
        shorter.hint("merge")
        .join(entries, ["bucket", "head", "tail"])
        .where("(is_longer OR own < middle) AND levenshtein(own, middle, 1) = 1")
        .selectExpr("head || own || tail AS one", "head || middle || tail AS other")
        .distinct()
    )


def _bisect_entries(entries: DataFrame) -> DataFrame:
    """Re-bucket each entry twice: once assuming the first half of `middle` is unedited, and once the second half."""
    with_lengths = entries.select(
        "*",
        *aliased_columns(
            front=f"({UNMATCHED_LENGTH_SQL}) >> 1",
            back=f"({UNMATCHED_LENGTH_SQL} + 1) >> 1",
        ),
    )
    halves_sql = """stack(2,
        head || left(middle, front), substr(middle, front + 1), tail,
        head, left(middle, length(middle) - back), right(middle, back) || tail
    ) AS (head, middle, tail)"""
    bisected = with_lengths.selectExpr("bucket", "is_longer", halves_sql)
    return bisected.withColumn("bucket", F.expr("xxhash64(bucket, head, tail)"))

"""Remove boilerplate lines shared across many sites, using only Spark SQL.

A line repeated within one site may be real content, while a line found on many sites is boilerplate such as a notice,
menu or licence. Distinct sites per line are estimated with a HyperLogLog sketch, whose size is bounded regardless of
cardinality. Exact counts are computed only for lines whose estimate is close to the threshold.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerlens.functions.expressions import literal, aliased_columns
from peerlens.llm.frames import (
    join_results,
    compute_once,
    quoted,
    row_key,
    unique_column_name,
    store,
    materialize_lookup,
    workspace,
)
from peerlens.operators.salting import (
    SALT_MASK_AGG,
    join_group_summary,
    replicate_per_salt,
    salt_expr,
)

NEWLINE = literal("\n")
WHITESPACE_CHARS = literal(" \t\v\f\r")
# Estimates within this many standard errors of the threshold are verified with an exact count.
SKETCH_ERROR_MARGIN = 6


def remove_shared_lines(
    docs: DataFrame,
    min_sites: int = 5,
    sketch_bits: int = 12,
    site_col: str = "source",
    id_col: str = "doc_id",
    text_col: str = "text",
    count_copies_once: bool = False,
    spare_first_copy: bool = False,
) -> DataFrame:
    """Remove lines that appear on at least `min_sites` sites from every document, and add `n_lines_removed`.

    Lines are split on LF and compared with surrounding whitespace trimmed. Blank lines are kept, and the remaining
    lines retain their order and content. A document that loses all its lines is kept with empty text.

    With `count_copies_once`, exact duplicate texts count toward one site: that of the lowest id among copies with a
    non-null site (null ids last, ties broken by site). Copying a whole document then does not make it boilerplate.
    With `spare_first_copy`, a document is considered syndicated if shared lines make up most of its bytes. Each such
    line is kept in the lowest-id syndicated document containing it, so it is not removed from the corpus entirely.

    Null and empty texts are unchanged, and long texts are not truncated. Documents with a null site do not contribute
    to site counts but still have shared lines removed. Ids may be null or non-unique; duplicate rows are preserved and
    do not increase site counts. Empty input produces empty output. An existing `n_lines_removed` column is overwritten.
    """
    key_expr = row_key(id_col, text_col)
    text_expr = quoted(text_col)
    removed_col = unique_column_name(docs, "removed_positions")
    lines_col = unique_column_name(docs, "all_lines")
    metadata_exprs = {"row_key": key_expr, "site": f"string({quoted(site_col)})"}
    if count_copies_once:
        metadata_exprs["text_key"] = row_key(text_col)
    syndication_exprs = (
        {"id": quoted(id_col), "text_bytes": f"octet_length({text_expr})"}
        if spare_first_copy
        else {}
    )
    with workspace() as store_result:
        lines = lines_to_count = store(
            _explode_and_hash_lines(
                docs.select(
                    *aliased_columns(
                        **metadata_exprs, **syndication_exprs, text=text_expr
                    )
                )
            )
        )
        if count_copies_once:
            origins = materialize_lookup(
                replicate_per_salt(
                    _find_origin_sites(
                        docs.select(
                            *aliased_columns(**metadata_exprs, id=quoted(id_col))
                        )
                    )
                )
            )
            lines_to_count = lines.join(
                origins, ["text_key", "salt"], "left"
            ).withColumn("site", F.expr("nvl(origin, site)"))
        boilerplate = materialize_lookup(
            replicate_per_salt(
                find_boilerplate_lines(lines_to_count, min_sites, sketch_bits)
            )
        )
        shared_lines = lines.join(boilerplate, ["line_hash", "salt"])
        if spare_first_copy:
            shared_lines = _exclude_first_copies(shared_lines)
        removals = store_result(
            shared_lines.groupBy("row_key").agg(
                F.collect_set("position").alias(removed_col)
            )
        )
    docs_with_removals = compute_once(
        join_results(docs, removals, key_expr),
        **{lines_col: f"split(nvl2({removed_col}, {text_expr}, NULL), {NEWLINE})"},
    )
    remaining_expr = f"transform(array_except(sequence(0, size({lines_col}) - 1), {removed_col}), i -> {lines_col}[i])"
    return docs_with_removals.withColumns(
        {
            text_col: F.expr(
                f"nvl2({removed_col}, array_join({remaining_expr}, {NEWLINE}), {text_expr})"
            ),
            "n_lines_removed": F.expr(
                f"bigint(coalesce(array_size({removed_col}), 0))"
            ),
        }
    ).drop(removed_col, lines_col)


def find_boilerplate_lines(
    lines: DataFrame, min_sites: int, sketch_bits: int
) -> DataFrame:
    """Return `line_hash` and `salts` for lines that appear on at least `min_sites` sites.

    `lines` must have the columns `line_hash`, `site` and `salt`.
    """
    if min_sites < 2:
        raise ValueError("A line is shared when at least two sites have it.")
    error_margin = 1 + min_sites * SKETCH_ERROR_MARGIN * 1.04 / math.sqrt(
        2**sketch_bits
    )
    # Hash the sites first because HLL sketches ignore empty strings.
    sketch_expr = f"hll_sketch_agg(nvl2(site, xxhash64(site), NULL), {sketch_bits})"
    candidates = store(
        lines.groupBy("line_hash")
        .agg(
            *aliased_columns(
                estimate=f"hll_sketch_estimate({sketch_expr})", salts=SALT_MASK_AGG
            )
        )
        .where(f"estimate >= {literal(min_sites - error_margin)}")
    )
    is_above_margin = F.col("estimate") > min_sites + error_margin
    borderline = candidates.where(~is_above_margin)
    confirmed = (
        lines.join(
            materialize_lookup(replicate_per_salt(borderline)),
            ["line_hash", "salt"],
            "left_semi",
        )
        .groupBy("line_hash")
        .agg(*aliased_columns(n_sites="count(DISTINCT site)", salts=SALT_MASK_AGG))
        .where(F.col("n_sites") >= min_sites)
    )
    return (
        candidates.where(is_above_margin)
        .select("line_hash", "salts")
        .union(confirmed.select("line_hash", "salts"))
    )


def _find_origin_sites(docs: DataFrame) -> DataFrame:
    """Return `text_key`, `salts` and `origin` (the first copy's site) for texts that appear on multiple sites."""
    return (
        docs.where("site IS NOT NULL")
        .select("*", *aliased_columns(salt=salt_expr("row_key")))
        .groupBy("text_key")
        .agg(
            *aliased_columns(
                origin="min(struct(isnull(id), id, site)).site",
                spread="min(site) < max(site)",
                salts=SALT_MASK_AGG,
            )
        )
        .where("spread")
        .drop("spread")
    )


def _exclude_first_copies(shared_lines: DataFrame) -> DataFrame:
    """Exclude each line's occurrences in the first syndicated (mostly shared) document that contains it."""
    shared_lines = store(
        shared_lines.select(
            "row_key", "position", "line_hash", "id", "bytes", "text_bytes"
        ).distinct()
    )
    syndicated_docs = (
        shared_lines.groupBy("row_key", "text_bytes")
        .agg(*aliased_columns(bytes="sum(bytes)"))
        .where("bytes > text_bytes / 2")
    )
    syndicated_lines = shared_lines.join(
        syndicated_docs.hint("merge"), "row_key", "left_semi"
    )
    with_first_copy = join_group_summary(
        syndicated_lines,
        "line_hash",
        "row_key",
        first="min(struct(isnull(id), id, row_key))",
    )
    first_copies = store(
        with_first_copy.where("row_key = first.row_key").select("row_key", "position")
    )
    return shared_lines.join(
        first_copies.hint("merge"), ["row_key", "position"], "left_anti"
    )


def _explode_and_hash_lines(docs: DataFrame) -> DataFrame:
    metadata_cols = docs.drop("text").columns
    line_hash_expr = f"unhex(left(sha2(btrim(line, {WHITESPACE_CHARS}), 256), 32))"
    derived_cols = aliased_columns(
        line_hash=line_hash_expr, salt=salt_expr("row_key"), bytes="octet_length(line)"
    )
    return (
        docs.selectExpr(
            *metadata_cols, f"posexplode(split(text, {NEWLINE})) AS (position, line)"
        )
        .where(f"btrim(line, {WHITESPACE_CHARS}) != ''")
        .select(*metadata_cols, "position", *derived_cols)
    )

"""Remove every occurrence of passages that are repeated in a corpus.

Recompression finds candidates (windows that contain a shared symbol) and verifies those that lie inside a shared
symbol. This resolves duplicate texts and the interior of long passages. Occurrences compress differently near passage
boundaries, so the remaining candidates are compared by 128-bit fingerprint, both with each other and with one
representative occurrence of each verified window.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from peerlens.functions.expressions import aliased_columns
from peerlens.llm.arrays import (
    Ragged,
    Words,
    range_coverage_mask,
    run_offsets,
    mix64,
    window_hashes,
)
from peerlens.llm.frames import map_texts, quoted, row_key, unique_column_name, store
from peerlens.llm.repeats.exchange import (
    RECORD_FIELDS,
    SPANS_TYPE,
    join_ranges,
    choose_bucket_count,
    window_coverage_mask,
    map_reduce,
    range_mask,
    build_window_records,
    merge_ranges_by_row,
    records_to_ranges,
    span_lists,
)
from peerlens.llm.repeats.recompression import find_anchors_and_proofs
from peerlens.llm.repeats.screening import find_candidate_windows

WINDOW_DTYPE = np.dtype([*RECORD_FIELDS, ("check", "u8"), ("is_repeated", "?")])
MAX_WINDOW_WORDS = 10_000


def remove_repeated_passages(
    docs: DataFrame,
    window_words: int = 35,
    id_col: str = "doc_id",
    text_col: str = "text",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Remove every word in a window of `window_words` consecutive words that also occurs at another position.

    Returns the `keep` columns (all by default), followed by the remaining text in `text_col`, the original `n_words`,
    the `n_removed` word count, and `removed_spans` as byte ranges of the input. Words are split on ASCII whitespace and
    compared exactly; whitespace around the remaining text is preserved. Occurrences may be in the same text and may
    overlap. Windows are matched on the original input, and every occurrence is removed, including the first.

    Null texts are returned as empty, and texts shorter than a window are unchanged. Long texts are read in full. Ids
    may be null or non-unique. Duplicate rows count as separate occurrences, so words are removed from both. Empty
    input produces empty output. The new columns replace input columns of the same name.
    """
    if not 0 < window_words <= MAX_WINDOW_WORDS:
        raise ValueError(f"A window has between 1 and {MAX_WINDOW_WORDS} words.")
    key_expr = row_key(id_col, text_col)
    texts_df = docs.select(*aliased_columns(text=quoted(text_col), row_key=key_expr))
    n_buckets = choose_bucket_count(texts_df)
    candidate_col = unique_column_name(docs, "suspects")
    false_positive_col = unique_column_name(docs, "cleared")

    def compute_fingerprints(chunk: pa.RecordBatch) -> np.ndarray:
        words = Words.of(Ragged.of_bytes(chunk["text"])).hashes
        is_candidate, is_verified, is_representative = (
            range_mask(chunk[name], words)
            for name in (candidate_col, "proven", "witnessed")
        )
        starts = np.flatnonzero(is_candidate & ~is_verified | is_representative)
        key_hashes, check_hashes = (
            window_hashes(hashes, window_words)[starts]
            for hashes in (words.values, mix64(words.values))
        )
        fields = {
            "key": key_hashes,
            "check": check_hashes,
            "length": 1,
            "is_repeated": is_representative[starts],
        }
        return build_window_records(
            WINDOW_DTYPE, chunk["row_key"], words, starts, **fields
        )

    def remove_duplicate_spans(
        texts: pa.Array, candidates: pa.Array, false_positives: pa.Array
    ) -> list[pa.Array]:
        text_bytes = Ragged.of_bytes(texts)
        words = Words.of(text_bytes)
        is_repeated = range_mask(candidates, words.hashes) & ~range_mask(
            false_positives, words.hashes
        )
        removal_mask = window_coverage_mask(is_repeated, words.hashes, window_words)
        rows, run_starts, run_stops = removal_mask.true_runs()
        byte_starts = words.starts[removal_mask.offsets[rows] + run_starts]
        byte_stops = words.stops[removal_mask.offsets[rows] + run_stops - 1]
        return [
            text_bytes.where(
                ~range_coverage_mask(byte_starts, byte_stops, len(text_bytes.values))
            )
            .to_binary()
            .view(pa.string()),
            pa.array(removal_mask.lengths),
            pa.array(removal_mask.sums(np.int64)),
            span_lists(
                rows,
                byte_starts - text_bytes.offsets[rows],
                byte_stops - text_bytes.offsets[rows],
                len(text_bytes),
            ),
        ]

    candidates_df = store(
        screen_by_symbols(texts_df, window_words, n_buckets, candidate_col)
    )
    candidate_texts_df = texts_df.join(candidates_df, "row_key")
    unique_df = map_reduce(
        candidate_texts_df,
        WINDOW_DTYPE,
        compute_fingerprints,
        lambda records: [_deduplicate_windows(records)],
        _unique_window_ranges,
        n_buckets,
    )
    annotated_df = join_ranges(
        docs,
        candidates_df.select("row_key", candidate_col),
        merge_ranges_by_row(unique_df, false_positive_col),
        key_expr,
    )
    schema = f"{quoted(text_col)} string, n_words long, n_removed long, removed_spans {SPANS_TYPE}"
    return map_texts(
        annotated_df,
        [quoted(text_col), candidate_col, false_positive_col],
        remove_duplicate_spans,
        schema,
        docs.columns if keep is None else keep,
    )


def screen_by_symbols(
    texts_df: DataFrame, width: int, n_buckets: int, candidate_col: str
) -> DataFrame:
    """Return, per `row_key`, candidate ranges in `candidate_col` and those verified by a shared symbol in `proven`.

    One representative occurrence of each such symbol is also listed in `witnessed`.
    """

    def build_merge_expr(condition: str) -> str:
        starts, stops = (
            f"collect_set(if({condition}, proof_{bound}, NULL))"
            for bound in ("start", "stop")
        )
        return f"struct(array_except({starts}, {stops}) AS starts, array_except({stops}, {starts}) AS stops)"

    windows_df = find_candidate_windows(
        texts_df,
        lambda text_bytes: find_anchors_and_proofs(Words.of(text_bytes).hashes, width),
        n_buckets,
        with_proofs=True,
    )
    ranges_df = windows_df.selectExpr(
        "row_key",
        "occurrences IS NOT NULL AS is_witness",
        *(f"if(is_proof, NULL, {bound}) AS {bound}" for bound in ("start", "stop")),
        *(
            f"if(is_proof, {bound}, NULL) AS proof_{bound}"
            for bound in ("start", "stop")
        ),
    )
    return merge_ranges_by_row(
        ranges_df,
        candidate_col,
        proven=build_merge_expr("true"),
        witnessed=build_merge_expr("is_witness"),
    )


def _deduplicate_windows(records: np.ndarray) -> np.ndarray:
    """Keep one record per fingerprint, setting `is_repeated` if it had duplicates."""
    order = np.lexsort((records["check"], records["key"]))
    group_offsets = run_offsets(records["key"][order], records["check"][order])
    distinct = records.take(order[group_offsets[:-1]])
    distinct["is_repeated"] |= np.diff(group_offsets) > 1
    return distinct


def _unique_window_ranges(records: np.ndarray) -> pa.Table:
    distinct = _deduplicate_windows(records)
    return records_to_ranges(distinct[~distinct["is_repeated"]])

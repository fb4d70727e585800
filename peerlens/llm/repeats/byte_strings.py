"""Remove long byte strings that already occur in an earlier document.

This avoids building a corpus-wide suffix array. Candidate fragments are grouped into families by minimizer and
deduplicated to their earliest copy. Matching statistics against run-length indexes then identify first occurrences.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from peerlens.functions.expressions import aliased_columns
from peerlens.llm.arrays import Ragged
from peerlens.llm.frames import map_texts, quoted, row_key, unique_column_name, store
from peerlens.llm.repeats.exchange import (
    SPANS_TYPE,
    join_ranges,
    choose_bucket_count,
    window_coverage_mask,
    map_reduce,
    range_mask,
    merge_ranges_by_row,
    span_lists,
)
from peerlens.llm.repeats.fragments import Fragmenter
from peerlens.llm.repeats.screening import find_candidate_windows

MAX_WINDOW_BYTES = 1000
# Hot keys (oversized families) are sent to all tasks modulo this value, which takes at most 32 MB. A family that
# collides with a hot key's slot is also split into single windows, which adds work but does not change the result.
FREQUENT_HASH_SLOTS = 1 << 23


def remove_earlier_strings(
    docs: DataFrame,
    window_bytes: int = 50,
    max_family: int = 2048,
    id_col: str = "doc_id",
    text_col: str = "text",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Remove every UTF-8 byte in a window of `window_bytes` that also occurs in a text with a smaller integer id.

    Returns the `keep` columns (all by default), followed by the `remaining` bytes, the original `n_bytes`, `n_removed`,
    and the maximal `removed_spans`. Removal can split a character, so `remaining` is binary. Windows are matched on
    the original input and never cross text boundaries. A family of more than `max_family` fragments is repartitioned
    by individual window, which bounds task memory without changing the result.

    Null texts are treated as empty, and texts shorter than a window are unchanged. Long texts are read in full. Rows
    with equal ids, including duplicate rows, are not deduplicated against each other. Rows with a null id are excluded
    from matching. Empty input produces empty output. The new columns replace input columns of the same
    name.
    """
    if not 0 < window_bytes <= MAX_WINDOW_BYTES:
        raise ValueError(f"A window has between 1 and {MAX_WINDOW_BYTES} bytes.")
    key_expr = row_key(id_col, text_col)
    fragmenter = Fragmenter(window_bytes)
    texts_df = docs.select(
        *aliased_columns(
            text=quoted(text_col), row_key=key_expr, id=f"bigint({quoted(id_col)})"
        )
    ).dropna()
    n_buckets = choose_bucket_count(texts_df)
    candidate_col = unique_column_name(docs, "suspects")
    false_positive_col = unique_column_name(docs, "cleared")

    hot_slots_expr = f"collect_set(int(pmod(key, {FREQUENT_HASH_SLOTS}))) FILTER (WHERE occurrences > {max_family})"
    windows_df = find_candidate_windows(
        texts_df, lambda text_bytes: [fragmenter.anchors(text_bytes)], n_buckets
    )
    screened_df = store(
        merge_ranges_by_row(windows_df, candidate_col, crowded_slots=hot_slots_expr)
    )
    hot_slots = (
        screened_df.selectExpr("explode(crowded_slots) AS slot")
        .distinct()
        .toArrow()["slot"]
        .to_numpy()
    )
    candidates_df = screened_df.drop("crowded_slots")

    def extract_fragments(chunk: pa.RecordBatch) -> np.ndarray:
        return fragmenter.suspect_fragments(
            chunk["text"], chunk["row_key"], chunk["id"], chunk[candidate_col]
        )

    def combine_fragments(records: np.ndarray) -> Iterator[np.ndarray]:
        records, *_ = fragmenter.earliest(records)
        is_hot_key = np.isin(
            (records["key"] % FREQUENT_HASH_SLOTS).astype(np.int32),
            hot_slots,
            kind="table",
        )
        yield records.compress(~is_hot_key)
        records, batch_size = (
            records.compress(is_hot_key),
            len(records) // fragmenter.most_windows + 1,
        )
        for offset in range(0, len(records), batch_size):
            yield fragmenter.earliest(
                fragmenter.single_windows(records[offset : offset + batch_size])
            )[0]

    def remove_duplicate_spans(
        texts: pa.Array, candidates: pa.Array, false_positives: pa.Array
    ) -> list[pa.Array]:
        text_bytes = Ragged.of_bytes(texts)
        removal_mask = window_coverage_mask(
            range_mask(candidates, text_bytes)
            & ~range_mask(false_positives, text_bytes),
            text_bytes,
            window_bytes,
        )
        remaining = text_bytes.where(~removal_mask.values)
        spans = span_lists(*removal_mask.true_runs(), len(text_bytes))
        return [
            remaining.to_binary(),
            pa.array(text_bytes.lengths),
            pa.array(text_bytes.lengths - remaining.lengths),
            spans,
        ]

    candidate_texts_df = texts_df.join(candidates_df, "row_key").dropDuplicates(
        ["row_key"]
    )
    first_seen_df = map_reduce(
        candidate_texts_df,
        fragmenter.record,
        extract_fragments,
        combine_fragments,
        fragmenter.first_occurrences,
        n_buckets,
    )
    annotated_df = join_ranges(
        docs,
        candidates_df,
        merge_ranges_by_row(first_seen_df, false_positive_col),
        key_expr,
    )
    schema = (
        f"remaining binary, n_bytes long, n_removed long, removed_spans {SPANS_TYPE}"
    )
    return map_texts(
        annotated_df,
        [quoted(text_col), candidate_col, false_positive_col],
        remove_duplicate_spans,
        schema,
        docs.columns if keep is None else keep,
    )

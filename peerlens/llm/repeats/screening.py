"""Candidate generation for both repeat operators: find the windows whose anchor occurs more than once in the corpus."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from peerlens.llm.arrays import Ragged, run_start_mask, run_offsets, mix64
from peerlens.llm.repeats.exchange import (
    RANGE_SCHEMA,
    RECORD_FIELDS,
    map_reduce,
    build_window_records,
    records_to_ranges,
)

# `count` is the number of occurrences that a record represents.
ANCHOR_DTYPE = np.dtype([*RECORD_FIELDS, ("count", "u4")])
# `check` is 0 for an anchor. For a proof it is a second, independent hash, which must match along with the key.
ANCHOR_OR_PROOF_DTYPE = np.dtype([*ANCHOR_DTYPE.descr, ("check", "u8")])
# Adjacent records get the same salt, because they compress well together.
SALT_GROUP_SIZE = 64


@dataclass(frozen=True)
class Anchors:
    """Runs of consecutive windows that share one anchor occurrence. `starts` are offsets into the concatenated `texts`.

    A run with a nonzero check is a proof: its key identifies a span that fully contains its windows, so a duplicate
    key guarantees that those windows are repeated.
    """

    texts: Ragged
    starts: np.ndarray
    lengths: np.ndarray
    keys: np.ndarray
    checks: np.ndarray | int = 0


def anchor_runs(
    texts: Ragged, selected_anchors: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run of windows within one text that selected the same anchor."""
    within_text = texts.window_starts(width)
    is_run_start = run_start_mask(selected_anchors, within_text)
    is_run_start[texts.starts[texts.lengths > 0]] = True
    offsets = np.append(np.flatnonzero(is_run_start), len(is_run_start))
    is_valid = within_text[offsets[:-1]]
    return offsets[:-1][is_valid], np.diff(offsets)[is_valid]


def find_candidate_windows(
    texts: DataFrame,
    find_anchors: Callable[[Ragged], Sequence[Anchors]],
    n_buckets: int,
    with_proofs: bool = False,
) -> DataFrame:
    """Return `RANGE_SCHEMA` rows for the candidate windows. `is_proof` marks windows already known to be repeated.

    One row per shared anchor also has its `key` and its number of `occurrences`; both are null in the other rows.
    """
    dtype = ANCHOR_OR_PROOF_DTYPE if with_proofs else ANCHOR_DTYPE

    def to_records(anchors: Anchors, row_keys: pa.Array) -> np.ndarray:
        checks = {"check": anchors.checks} if with_proofs else {}
        return build_window_records(
            dtype,
            row_keys,
            anchors.texts,
            anchors.starts,
            key=anchors.keys,
            length=anchors.lengths,
            **checks,
        )

    def map_batch(batch: pa.RecordBatch) -> np.ndarray:
        anchor_sets = find_anchors(Ragged.of_bytes(batch["text"]))
        return np.concatenate(
            [to_records(anchors, batch["row_key"]) for anchors in anchor_sets]
        )

    schema = f"{RANGE_SCHEMA}, key long, occurrences long, is_proof boolean"
    return map_reduce(
        texts,
        dtype,
        map_batch,
        _salt_duplicate_keys,
        _shared_anchor_ranges,
        n_buckets,
        schema,
    )


def _group_by_anchor(
    records: np.ndarray, indices: np.ndarray | slice = slice(None)
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort order that groups the selected records by anchor, and the offsets of the groups."""
    columns = [
        records[name][indices]
        for name in ("check", "key")
        if name in records.dtype.names
    ]
    order = np.lexsort(columns) if len(columns) > 1 else np.argsort(columns[0])
    return order, run_offsets(*(column[order] for column in columns))


def _salt_duplicate_keys(records: np.ndarray) -> list[np.ndarray]:
    """Store each key's count on one representative. The other records are known duplicates, salted to avoid skew."""
    order, offsets = _group_by_anchor(records)
    records["count"][order[offsets[:-1]]] = np.diff(offsets)
    duplicates = np.flatnonzero(records["count"] == 0)
    records["key"][duplicates] = mix64(
        duplicates.astype(np.uint64) // SALT_GROUP_SIZE + records["key"].sum()
    )
    return [records]


def _shared_anchor_ranges(records: np.ndarray) -> pa.Table:
    representatives = np.flatnonzero(records["count"])
    order, offsets = _group_by_anchor(records, representatives)
    representatives = representatives[order]
    counts_by_key = Ragged(records["count"][representatives], offsets)
    occurrences = np.zeros(len(records), np.int64)
    occurrences[representatives[counts_by_key.starts]] = counts_by_key.sums(np.int64)
    shared = np.flatnonzero(occurrences != 1)
    records = records.take(shared)
    occurrences = occurrences[shared]
    is_proof = (
        records["check"] != 0
        if "check" in records.dtype.names
        else np.zeros(len(records), bool)
    )
    return (
        records_to_ranges(records)
        .append_column(
            "key", pa.array(records["key"].astype(np.int64), mask=occurrences == 0)
        )
        .append_column("occurrences", pa.array(occurrences, mask=occurrences == 0))
        .append_column("is_proof", pa.array(is_proof))
    )

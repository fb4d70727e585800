"""Split texts into fragments so that identical byte strings are assigned to the same small index.

A window's anchor is its minimizer: the lowest-hashing substring of about half the window's length. A fragment is a run
of consecutive windows with the same minimizer, and a family is all fragments that share a minimizer. Identical windows
have identical minimizers, so a family contains every occurrence of its windows and can be indexed independently.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from peerlens.llm.arrays import (
    SPLITMIX64_CONSTANTS,
    Ragged,
    expand_ranges,
    hash_pair,
    lengths_to_offsets,
    run_start_mask,
    run_offsets,
)
from peerlens.llm.repeats.exchange import (
    RECORD_FIELDS,
    range_mask,
    build_window_records,
    records_to_ranges,
)
from peerlens.llm.repeats.run_length_index import RunLengthIndex
from peerlens.llm.repeats.screening import Anchors, anchor_runs

FRAGMENTS_PER_INDEX = 8000
POSITION_MASK = np.uint64(0xFFFFFFFF)


@dataclass(frozen=True)
class Fragmenter:
    """Task-local fragment operations for windows of `width` bytes."""

    width: int

    @property
    def minimizer_bytes(self) -> int:
        return (self.width + 1) // 2

    @property
    def most_windows(self) -> int:
        return self.width - self.minimizer_bytes + 1

    @property
    def record(self) -> np.dtype:
        return np.dtype(
            [
                *RECORD_FIELDS,
                ("id", "i8"),
                ("content", "u1", (self.most_windows + self.width - 1,)),
            ]
        )

    def anchors(self, texts: Ragged) -> Anchors:
        """Find minimizers, ranking substrings by a hash of up to eight leading bytes. Ties go to the leftmost."""
        n_bytes = len(texts.values)
        padded = np.pad(texts.values, (0, self.width + 8))
        prefixes = _sliding_uint64_view(padded) << np.uint64(
            8 * max(8 - self.minimizer_bytes, 0)
        )
        min_ranks = prefixes * SPLITMIX64_CONSTANTS[0] & ~POSITION_MASK | np.arange(
            len(prefixes), dtype=np.uint64
        )
        span = 1
        while span < self.most_windows:
            step = min(span, self.most_windows - span)
            min_ranks = np.minimum(min_ranks[:-step], min_ranks[step:])
            span = span + step
        minimizer_positions = min_ranks[:n_bytes].astype(np.uint32)
        starts, lengths = anchor_runs(texts, minimizer_positions, self.width)
        return Anchors(
            texts,
            starts,
            lengths,
            _hash_at(padded, minimizer_positions[starts], self.minimizer_bytes),
        )

    def suspect_fragments(
        self,
        texts: pa.Array,
        row_keys: pa.Array,
        doc_ids: pa.Array,
        candidates: pa.Array,
    ) -> np.ndarray:
        text_bytes = Ragged.of_bytes(texts)
        anchors = self.anchors(text_bytes)
        is_candidate = range_mask(candidates, text_bytes)[anchors.starts]
        starts = anchors.starts[is_candidate]
        lengths = anchors.lengths[is_candidate]
        max_bytes = self.record["content"].itemsize
        content = sliding_window_view(
            np.pad(text_bytes.values, (0, max_bytes)), max_bytes
        )[starts] * self._in_fragment(lengths)
        fragment_doc_ids = doc_ids.to_numpy()[text_bytes.row_at(starts)]
        fields = {
            "key": anchors.keys[is_candidate],
            "length": lengths,
            "id": fragment_doc_ids,
            "content": content,
        }
        return build_window_records(self.record, row_keys, text_bytes, starts, **fields)

    def earliest(self, records: np.ndarray) -> tuple[np.ndarray, np.ndarray, Ragged]:
        """Return the lowest-id records per distinct fragment, their dictionary indices, and the fragment dictionary."""
        sizes = records["length"].astype(np.int64) + self.width - 1
        contents = Ragged(
            records["content"][self._in_fragment(records["length"])],
            lengths_to_offsets(sizes),
        )
        encoded = contents.to_binary().dictionary_encode()
        dict_indices = encoded.indices.to_numpy()
        min_ids = np.full(len(encoded.dictionary), np.iinfo(np.int64).max)
        np.minimum.at(min_ids, dict_indices, records["id"].copy())
        earliest_indices = np.flatnonzero(records["id"] == min_ids[dict_indices])
        return (
            records.take(earliest_indices),
            dict_indices[earliest_indices],
            Ragged.of_bytes(encoded.dictionary),
        )

    def single_windows(self, records: np.ndarray) -> np.ndarray:
        """Explode fragments into single windows keyed by a hash of all their bytes, to spread a family over buckets."""
        window_offsets = expand_ranges(
            np.zeros(len(records), np.int64), records["length"]
        )
        exploded = np.repeat(records, records["length"])
        windows = sliding_window_view(exploded["content"], self.width, axis=1)[
            np.arange(len(window_offsets)), window_offsets
        ]
        exploded["content"][:, : self.width], exploded["content"][:, self.width :] = (
            windows,
            0,
        )
        exploded["key"] = _hash_at(
            np.pad(windows.ravel(), (0, 8)),
            np.arange(len(window_offsets)) * self.width,
            self.width,
        )
        exploded["start"] += window_offsets
        exploded["length"] = 1
        return exploded

    def first_occurrences(self, records: np.ndarray) -> pa.Table:
        """Return the ranges of windows not found in any text with a smaller id. Requires complete families."""
        records, dict_indices, fragments = self.earliest(records)
        keys = np.empty(len(fragments), np.uint64)
        doc_ids = np.empty(len(fragments), np.int64)
        keys[dict_indices], doc_ids[dict_indices] = records["key"], records["id"]
        is_first_seen = fragments.window_starts(self.width) & ~find_earlier_matches(
            fragments, keys, doc_ids, self.width
        )
        rows, starts, stops = Ragged(is_first_seen, fragments.offsets).true_runs()
        run_indices = Ragged.gather(rows, np.arange(len(rows)), len(fragments)).take(
            dict_indices
        )
        first_seen = np.repeat(records, run_indices.lengths)
        first_seen["start"] += starts[run_indices.values]
        first_seen["length"] = (stops - starts)[run_indices.values]
        return records_to_ranges(first_seen)

    def _in_fragment(self, lengths: np.ndarray) -> np.ndarray:
        return (
            np.arange(1 - self.width, self.most_windows, dtype=np.int16)
            < lengths.astype(np.int16)[:, None]
        )


def find_earlier_matches(
    fragments: Ragged, family_keys: np.ndarray, doc_ids: np.ndarray, width: int
) -> np.ndarray:
    """Return a mask of the positions whose `width`-byte window occurs in a same-family fragment with a smaller id.

    The earlier half of each collection is indexed, and the later half is streamed against that index.
    """
    fragment_indices, collection_ids, is_later = _bisect_families(family_keys, doc_ids)
    is_matched = np.zeros(len(fragments.values), bool)
    boundaries = run_offsets(collection_ids)
    for start, stop in pairwise(
        boundaries[run_offsets(boundaries[:-1] // FRAGMENTS_PER_INDEX)]
    ):
        batch = fragment_indices[start:stop]
        batch_collections = collection_ids[start:stop] - collection_ids[start]
        is_query = is_later[start:stop]
        index = RunLengthIndex.build(
            fragments.take(batch[~is_query]), batch_collections[~is_query]
        )
        patterns = fragments.take(batch[is_query])
        positions = expand_ranges(fragments.starts[batch[is_query]], patterns.lengths)
        is_matched[
            positions[
                index.matching_statistics(patterns, batch_collections[is_query], width)
                >= width
            ]
        ] = True
    return is_matched


def _bisect_families(
    family_keys: np.ndarray, doc_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Recursively bisect each family by id, so that each (earlier, later) fragment pair is compared exactly once.

    Two sibling halves form a collection. Returns the fragment indices, their collection ids, and a later-half mask.
    """
    order = np.lexsort((doc_ids, family_keys))
    is_family_start = run_start_mask(family_keys[order])
    family_ids = np.cumsum(is_family_start) - 1
    global_rank = np.cumsum(run_start_mask(family_keys[order], doc_ids[order]))
    rank = global_rank - global_rank[is_family_start][family_ids]
    max_rank = rank[np.roll(is_family_start, -1)][family_ids]
    levels = np.arange(int(rank.max()).bit_length())[:, None]
    level, indices = np.nonzero(((rank >> levels) | 1) << levels <= max_rank)
    half_ids = rank[indices] >> level
    return (
        order[indices],
        np.cumsum(run_start_mask(level, family_ids[indices], half_ids // 2)),
        half_ids % 2 == 1,
    )


def _sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return a view of the eight bytes at each offset as a little-endian uint64."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,))


def _hash_at(padded: np.ndarray, starts: np.ndarray, n_bytes: int) -> np.ndarray:
    """Hash `n_bytes` bytes at each start offset. At least seven more bytes must follow each hashed range."""
    uint64_view = _sliding_uint64_view(padded)
    hashes = np.full(len(starts), n_bytes, np.uint64)
    for offset in range(0, n_bytes, 8):
        hashes = hash_pair(
            hashes,
            uint64_view[starts + offset] << np.uint64(8 * max(offset + 8 - n_bytes, 0)),
        )
    return hashes

"""Executor-side NumPy utilities for ragged arrays, word splitting, hashing and ranges."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

CHUNK_BYTES = 1 << 20
# Fixed overhead added to each row's size, which also bounds the number of rows per chunk.
ROW_BYTES = 256

SPLITMIX64_CONSTANTS = (
    np.uint64(0x9E3779B97F4A7C15),
    np.uint64(0xBF58476D1CE4E5B9),
    np.uint64(0x94D049BB133111EB),
)


def chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks of about `CHUNK_BYTES`.

    Size is measured on the first column, which must contain text or token ids.
    """
    for batch in batches:
        length_fn = (
            pc.list_value_length
            if pa.types.is_list(batch.column(0).type)
            else pc.binary_length
        )
        sizes = length_fn(batch.column(0)).fill_null(0).to_numpy() + ROW_BYTES
        for start, stop in pairwise(
            run_offsets(lengths_to_offsets(sizes)[:-1] // CHUNK_BYTES)
        ):
            yield batch.slice(start, stop - start)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask selecting the first row and every row that differs from the previous one in any column."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal rows, followed by the final end offset."""
    return np.append(np.flatnonzero(run_start_mask(*columns)), len(columns[0]))


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the indices covered by each range, concatenated in input order."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def range_coverage_mask(starts: np.ndarray, stops: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length `size` selecting positions covered by the half-open ranges, which may overlap."""
    starts, stops = np.sort(starts), np.sort(stops)
    starts[1:] = np.maximum(starts[1:], stops[:-1])
    boundaries = np.concatenate([[0], np.column_stack([starts, stops]).ravel(), [size]])
    return np.repeat(np.arange(len(boundaries) - 1) % 2 == 1, np.diff(boundaries))


@dataclass(frozen=True)
class Ragged:
    """Variable-length rows stored in a flat array: row i is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_bytes(cls, texts: pa.Array) -> "Ragged":
        """Build a ragged byte array from an Arrow string or binary array. Nulls become empty rows."""
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            texts.offset : texts.offset + len(texts) + 1
        ]
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @classmethod
    def of_lists(cls, lists: pa.Array) -> "Ragged":
        """Build a ragged array from an Arrow list array. Nulls become empty rows."""
        lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
        return cls(
            lists.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(lengths)
        )

    @classmethod
    def gather(cls, row_ids: np.ndarray, values: np.ndarray, n_rows: int) -> "Ragged":
        """Group values by row index, preserving input order within each row."""
        return cls(
            values[np.argsort(row_ids, kind="stable")],
            lengths_to_offsets(np.bincount(row_ids, minlength=n_rows)),
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @property
    def starts(self) -> np.ndarray:
        return self.offsets[:-1]

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self), dtype=np.int32), self.lengths)

    def row_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def take(self, rows: np.ndarray) -> "Ragged":
        lengths = self.offsets[rows + 1] - self.offsets[rows]
        return Ragged(
            self.values[expand_ranges(self.offsets[rows], lengths)],
            lengths_to_offsets(lengths),
        )

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter values by `mask`, preserving the number of rows."""
        return Ragged(
            self.values[mask],
            lengths_to_offsets(Ragged(mask, self.offsets).sums(np.int64)),
        )

    def sums(self, dtype: type | None = None) -> np.ndarray:
        is_nonempty = self.lengths > 0
        totals = np.zeros(
            (len(self), *self.values.shape[1:]), dtype or self.values.dtype
        )
        totals[is_nonempty] = np.add.reduceat(
            self.values, self.starts[is_nonempty], dtype=dtype
        )
        return totals

    def window_starts(self, width: int) -> np.ndarray:
        """Return a mask of the start positions where a window of `width` values fits within the row."""
        return range_coverage_mask(
            self.starts,
            np.maximum(self.offsets[1:] - width + 1, self.starts),
            len(self.values),
        )

    def true_runs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row, start and stop of each maximal run of true values. Positions are relative to the row."""
        is_run_start = run_start_mask(self.values)
        is_run_start[self.starts[self.lengths > 0]] = True
        boundaries = np.append(np.flatnonzero(is_run_start), len(is_run_start))
        is_true_run = self.values[boundaries[:-1]]
        starts = boundaries[:-1][is_true_run]
        stops = boundaries[1:][is_true_run]
        rows = self.row_at(starts)
        return rows, starts - self.offsets[rows], stops - self.offsets[rows]

    def to_binary(self) -> pa.Array:
        """Convert to an Arrow binary array containing the raw bytes of each row."""
        offsets = (self.offsets * self.values.itemsize).astype(np.int32)
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(np.ascontiguousarray(self.values).view(np.uint8)),
        ]
        return pa.Array.from_buffers(pa.binary(), len(self), buffers)

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), self.values)


@dataclass(frozen=True)
class Words:
    """Byte offsets and 64-bit hashes of the words in a batch of texts. `hashes` has one row per text."""

    starts: np.ndarray
    stops: np.ndarray
    hashes: Ragged

    @classmethod
    def of(cls, texts: Ragged) -> "Words":
        """Split texts on ASCII whitespace (space, and tab through carriage return) and hash each word."""
        data = texts.values
        is_word_byte = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[texts.offsets] = False
        starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        stops = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        dict_encoded = (
            Ragged(data[is_word_byte], lengths_to_offsets(stops - starts))
            .to_binary()
            .dictionary_encode()
        )
        distinct_words = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, distinct_words),
            np.uint64,
            len(distinct_words),
        )
        return cls(
            starts,
            stops,
            Ragged(
                hashes[dict_encoded.indices.to_numpy()],
                np.searchsorted(starts, texts.offsets),
            ),
        )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every input bit affects every output bit."""
    values = values ^ (values >> np.uint64(30))
    values *= SPLITMIX64_CONSTANTS[1]
    values ^= values >> np.uint64(27)
    values *= SPLITMIX64_CONSTANTS[2]
    values ^= values >> np.uint64(31)
    return values


def hash_pair(left: np.ndarray, right: np.ndarray | int) -> np.ndarray:
    """Compute an order-dependent hash of two 64-bit values."""
    return mix64(
        left * SPLITMIX64_CONSTANTS[0] + np.asarray(right).astype(np.uint64, copy=False)
    )


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of `width` values by doubling: each pass combines adjacent or overlapping windows."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = hash_pair(values[:-step], values[step:])
        current_width += step
    return values

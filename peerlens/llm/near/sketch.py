"""Shingle sets and their fast similarity sketches (Dahlgaard, Knudsen and Thorup, 2017)."""

import numpy as np
import pyarrow as pa

from peerlens.llm.arrays import (
    Ragged,
    Words,
    hash_pair,
    lengths_to_offsets,
    run_start_mask,
    window_hashes,
)

EMPTY_BIN = np.iinfo(np.uint64).max
# The low bits of a hash select the bin. They are then shifted out and the round number is stored in the high bits,
# so values from earlier rounds are always smaller.
BIN_BITS = 16


def shingle_sets(texts: pa.Array, width: int) -> Ragged:
    """Return the sorted 64-bit hashes of each text's distinct `width`-word shingles, with A-Z lowercased.

    A text with fewer than `width` words yields a single shingle, and a text without words yields none.
    """
    text_bytes = Ragged.of_bytes(texts)
    words = Words.of(
        Ragged(
            np.frombuffer(text_bytes.values.tobytes().lower(), np.uint8),
            text_bytes.offsets,
        )
    ).hashes
    pad_lengths = np.where(words.lengths > 0, np.maximum(width - words.lengths, 0), 0)
    padded = np.insert(words.values, np.repeat(words.offsets[1:], pad_lengths), 0)
    words = Ragged(padded, lengths_to_offsets(words.lengths + pad_lengths))
    hashes = window_hashes(np.pad(padded, (0, width - 1)), width)
    shingles = Ragged(hashes, words.offsets).where(words.window_starts(width))
    for row in range(len(shingles)):
        shingles[row].sort()
    return shingles.where(run_start_mask(shingles.values, shingles.owners()))


def similarity_sketches(sets: Ragged, size: int) -> np.ndarray:
    """Compute a sketch with `size` coordinates for each set.

    Two sets match on a coordinate with probability equal to their Jaccard similarity.

    Each round hashes every element to one bin, and each bin keeps its minimum value. A set is finished once all its
    bins are filled, which takes one round for a large set. If `size` rounds are not enough, up to `size` more assign
    all elements to each bin in turn, so a non-empty set has no empty bins. The number of matching coordinates
    satisfies the same Chernoff bounds as `size` independent MinHashes, at a fraction of the cost.
    """
    sketches = np.full((len(sets), size), EMPTY_BIN, np.uint64)
    elements = sets.values
    row_indices = sets.owners().astype(np.int64)
    for round_index in range(2 * size):
        if not len(elements):
            break
        hashes = hash_pair(elements, round_index)
        bins = (
            (hashes % (1 << BIN_BITS)).astype(np.int64) * size >> BIN_BITS
            if round_index < size
            else round_index - size
        )
        np.minimum.at(
            sketches.reshape(-1),
            row_indices * size + bins,
            hashes >> BIN_BITS | round_index << (64 - BIN_BITS),
        )
        unfinished = (sketches == EMPTY_BIN).any(axis=1)[row_indices]
        elements = elements[unfinished]
        row_indices = row_indices[unfinished]
    return sketches


def band_hashes(sketches: np.ndarray, n_bands: int) -> np.ndarray:
    """Hash each band of consecutive coordinates, seeded by the band index so different bands hash differently."""
    rows = sketches.reshape(len(sketches), n_bands, -1)
    hashes = np.arange(n_bands, dtype=np.uint64)
    for row in range(rows.shape[2]):
        hashes = hash_pair(hashes, rows[:, :, row])
    return hashes

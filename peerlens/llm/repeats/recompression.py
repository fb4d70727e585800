"""Detect and verify repeated word windows using recompression (Jez, 2015).

Each round compresses a text into fewer, longer symbols in two steps. Run compression replaces each run of identical
symbols with a new symbol. Pair compression partitions the symbols into left and right sets and merges each adjacent
left-right pair. A new symbol's name is the hash of its children, and its side is a hash of its name, so names are
consistent across tasks without exchanging a dictionary after each round.

Two occurrences of a passage therefore compress identically, except near their boundaries. To keep matching exact, each
symbol tracks its context: the range of words that determined how it was formed. Wherever those words recur, so does the
symbol. A window's anchor is the highest-scoring symbol whose context it contains, so equal windows have equal anchors.

Rounds continue until each text is a single symbol. Equal names represent equal word sequences, so a symbol that occurs
twice proves that every window inside it is repeated. A window's proof is the first symbol that fully contains it.
"""

from collections.abc import Iterator, Sequence
from itertools import count
from typing import NamedTuple

import numpy as np

from peerlens.llm.arrays import Ragged, hash_pair, run_start_mask, mix64
from peerlens.llm.repeats.screening import Anchors, anchor_runs

# Symbols of this many words rarely repeat by chance, so beyond this length a narrower context is preferred.
DISTINCTIVE_WORDS = 7
MIN_WORDS = 3
INDEX_BITS = 32


class Symbols(NamedTuple):
    """Symbols in columnar form. Each covers the word range [`start`, `stop`) and has the context [`low`, `high`)."""

    name: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def take(self, indices: np.ndarray) -> "Symbols":
        return Symbols(*(column.take(indices) for column in self))

    def depend_on(self, indices: np.ndarray, dependencies: "Symbols") -> None:
        """Extend the contexts at `indices` in place to include those of `dependencies`."""
        np.minimum.at(self.low, indices, dependencies.low)
        np.maximum.at(self.high, indices, dependencies.high)


class RecompressionStep(NamedTuple):
    """A step's new symbols (`made`) and split points (`seams`): the start of a pair's right child, or of a run."""

    made: Symbols
    seams: np.ndarray


def find_anchors_and_proofs(words: Ragged, width: int) -> tuple[Anchors, Anchors]:
    """Return the anchors that detect repeated windows of `width` words, and the proofs that verify them."""
    steps = list(recompress(words))
    # Limit the anchor search: contexts outgrow a window soon after the rounds needed for symbols to reach that width.
    return _find_anchors(words, steps[: 4 * width.bit_length()], width), _find_proofs(
        words, steps, width
    )


def _find_anchors(
    words: Ragged, steps: Sequence[RecompressionStep], width: int
) -> Anchors:
    """Select an anchor for each window of `width` words, falling back to its first word if no symbol fits."""
    n_words = len(words.values)
    eligible = [
        new_symbols.take(
            np.flatnonzero(
                (new_symbols.high - new_symbols.low <= width)
                & (new_symbols.stop - new_symbols.start >= MIN_WORDS)
            )
        )
        for new_symbols, _ in steps
    ]
    symbols = Symbols(*map(np.concatenate, zip(*eligible)))
    capped_lengths = np.minimum(symbols.stop - symbols.start, DISTINCTIVE_WORDS).astype(
        np.int64
    )
    scores = (
        capped_lengths * width + width - (symbols.high - symbols.low)
    ) << INDEX_BITS | np.arange(len(capped_lengths))
    best_scores = _max_over_ranges(
        scores, np.maximum(symbols.high - width, 0), symbols.low + 1, n_words
    )
    anchor_indices = np.where(
        best_scores > 0,
        n_words + (best_scores & ((1 << INDEX_BITS) - 1)),
        np.arange(n_words),
    )
    starts, lengths = anchor_runs(words, anchor_indices, width)
    return Anchors(
        words,
        starts,
        lengths,
        np.concatenate([words.values, symbols.name])[anchor_indices[starts]],
    )


def _find_proofs(
    words: Ragged, steps: Sequence[RecompressionStep], width: int
) -> Anchors:
    """Return each pair of at least `width` words, with its windows that cross its split point.

    A window has at most one proof.
    """
    pairs = []
    for new_symbols, split_points in steps:
        pair_indices = np.flatnonzero(
            (new_symbols.stop - new_symbols.start >= width)
            & (split_points > new_symbols.start)
        )
        pairs.append(
            (
                new_symbols.name[pair_indices],
                new_symbols.start[pair_indices],
                split_points[pair_indices],
                new_symbols.stop[pair_indices],
            )
        )
    names, starts, split_points, stops = map(np.concatenate, zip(*pairs))
    first = np.maximum(starts, split_points - width + 1)
    last = np.minimum(split_points - 1, stops - width)
    prefix_sums = np.concatenate(
        [np.zeros(1, np.uint64), np.cumsum(mix64(words.values))]
    )
    checksums = (prefix_sums[stops] - prefix_sums[starts]) | np.uint64(1)
    return Anchors(
        words,
        *(
            column[first <= last]
            for column in (first, last - first + 1, names, checksums)
        )
    )


def recompress(words: Ragged) -> Iterator[RecompressionStep]:
    """Yield compression steps until each text is a single symbol. Symbols never cross text boundaries."""
    positions = np.arange(len(words.values), dtype=np.int32)
    symbols = Symbols(words.values, positions, positions + 1, positions, positions + 1)
    is_text_start = np.zeros(len(positions) + 1, bool)
    is_text_start[words.offsets] = True
    n_texts = np.count_nonzero(words.lengths)
    for round_index in count():
        symbols, new_indices = _compress_runs(symbols, words.values, is_text_start)
        yield RecompressionStep(symbols.take(new_indices), symbols.start[new_indices])
        symbols, new_indices, split_points = _compress_pairs(
            symbols, round_index, is_text_start
        )
        yield RecompressionStep(symbols.take(new_indices), split_points)
        if len(symbols.name) == n_texts:
            return


def _compress_runs(
    symbols: Symbols, words: np.ndarray, is_text_start: np.ndarray
) -> tuple[Symbols, np.ndarray]:
    """Merge each maximal run of identical symbols. Return the compressed sequence and the new symbols' indices."""
    is_run_start = run_start_mask(symbols.name) | is_text_start.take(symbols.start)
    run_starts = np.flatnonzero(is_run_start)
    repeat_indices = np.flatnonzero(~is_run_start)
    run_lengths = np.diff(run_starts, append=len(is_run_start))
    runs = symbols.take(run_starts)
    new_indices = np.flatnonzero(run_lengths > 1)
    runs.name[new_indices] = hash_pair(runs.name[new_indices], run_lengths[new_indices])
    runs.stop[new_indices] = symbols.stop[
        run_starts[new_indices] + run_lengths[new_indices] - 1
    ]
    runs.depend_on(
        np.searchsorted(run_starts, repeat_indices) - 1, symbols.take(repeat_indices)
    )

    # One word of context on each side usually determines a run's boundary. Otherwise, include the whole neighbour.
    first_words = words.take(runs.start)
    last_words = words.take(runs.stop - 1)
    np.minimum(runs.low, runs.start - 1, out=runs.low)
    np.maximum(runs.high, runs.stop + 1, out=runs.high)
    ambiguous_left = np.flatnonzero(last_words[1:] == last_words[:-1]) + 1
    ambiguous_right = np.flatnonzero(first_words[1:] == first_words[:-1])
    runs.depend_on(ambiguous_left, symbols.take(run_starts[ambiguous_left] - 1))
    runs.depend_on(ambiguous_right, symbols.take(run_starts[ambiguous_right + 1]))
    return runs, new_indices


def _compress_pairs(
    symbols: Symbols, round_index: int, is_text_start: np.ndarray
) -> tuple[Symbols, np.ndarray, np.ndarray]:
    """Merge adjacent left-right pairs. Return the compressed sequence and the new symbols' indices and split points."""
    is_left = hash_pair(symbols.name, -1 - round_index).view(np.int64) < 0
    # A left symbol depends on the next symbol and a right symbol on the previous one, even if they are not merged.
    neighbour_indices = np.arange(len(is_left)) + (2 * is_left.view(np.int8) - 1)
    low = np.minimum(symbols.low, symbols.low.take(neighbour_indices, mode="clip"))
    high = np.maximum(symbols.high, symbols.high.take(neighbour_indices, mode="clip"))
    left_indices = np.flatnonzero(
        is_left[:-1] & ~is_left[1:] & ~is_text_start.take(symbols.start[1:])
    )
    keep_mask = np.ones(len(is_left), bool)
    keep_mask[left_indices + 1] = False
    pairs = symbols._replace(low=low, high=high).take(np.flatnonzero(keep_mask))
    new_indices = left_indices - np.arange(len(left_indices))
    pairs.name[new_indices] = hash_pair(
        symbols.name[left_indices], symbols.name[left_indices + 1]
    )
    pairs.stop[new_indices] = symbols.stop[left_indices + 1]
    return pairs, new_indices, symbols.stop[left_indices]


def _max_over_ranges(
    values: np.ndarray, starts: np.ndarray, stops: np.ndarray, size: int
) -> np.ndarray:
    """Return the maximum value among the ranges covering each position, or 0 if there are none.

    Works like a sparse table in reverse: each range is the union of two power-of-two blocks, and each block
    propagates its value to its two halves.
    """
    maxima = np.zeros(size, np.int64)
    lengths = stops - starts
    for level in reversed(range(int(lengths.max(initial=0)).bit_length())):
        block_size = 1 << level
        maxima[block_size:] = np.maximum(maxima[block_size:], maxima[:-block_size])
        range_indices = np.flatnonzero(lengths >> level == 1)
        np.maximum.at(maxima, starts[range_indices], values[range_indices])
        np.maximum.at(maxima, stops[range_indices] - block_size, values[range_indices])
    return maxima

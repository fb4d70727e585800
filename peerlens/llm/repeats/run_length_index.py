"""A run-length compressed Burrows-Wheeler index, sampled at run boundaries (r-index; Gagie, Navarro and Prezza, 2018).

The Burrows-Wheeler transform (BWT) of repetitive strings has few runs. The index stores one entry per run and samples
the suffix array only at each run's first and last row. That is enough for matching statistics (Bannai, Gagie and I,
2020): when a match cannot be extended, the best row to resume from is the nearest one with the required byte, which is
always at a run boundary.

One index holds many independent collections of strings, so that all are built and searched in one vectorized batch.
"""

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from peerlens.llm.arrays import Ragged, lengths_to_offsets, run_start_mask, run_offsets

# Byte b is encoded as symbol b + 1. Symbol 0 terminates every string.
END = 0
SYMBOL_BITS = 9
SEED_SYMBOLS = 4
ROW_BITS = 32


def suffix_array(text: np.ndarray, collection_ids: np.ndarray) -> np.ndarray:
    """Return the text positions sorted by collection and then by suffix, using prefix doubling.

    A suffix stops at its string's `END` terminator. Ties between equal suffixes are broken by position.
    """
    padded = np.pad(text, (0, SEED_SYMBOLS))
    keys = collection_ids.astype(np.int64)
    terminated = np.zeros(len(text), bool)
    for offset in range(SEED_SYMBOLS):
        symbols = padded[offset : offset + len(text)]
        terminated |= symbols == END
        keys = keys << SYMBOL_BITS | np.where(terminated, END, symbols)
    order = np.argsort(keys, kind="stable")
    is_group_start = np.append(run_start_mask(keys[order]) | terminated[order], True)
    rows = np.arange(len(text))
    ranks = np.empty(len(text), np.int64)
    prefix_length = SEED_SYMBOLS
    while True:
        # A suffix's rank is the first row of its group of tied suffixes. Only tied rows are sorted again.
        ranks[order[rows]] = np.maximum.accumulate(
            np.where(is_group_start[rows], rows, 0)
        )
        rows = rows[~(is_group_start[rows] & is_group_start[rows + 1])]
        if not len(rows):
            return order
        tied = order[rows]
        keys = ranks[tied] << ROW_BITS | ranks[tied + prefix_length]
        key_order = np.argsort(keys, kind="stable")
        order[rows], is_group_start[rows] = tied[key_order], run_start_mask(
            keys[key_order]
        )
        prefix_length *= 2


@dataclass(frozen=True)
class RunLengthIndex:
    """BWT runs sorted by `keys`, which pack the collection, symbol and first row of each run from high bits to low.

    `targets` holds the LF mapping of each run's first row. `first_samples` and `last_samples` hold the suffix array
    values at its first and last row. `entries` holds the run where a search starts in each collection, and `suffixes`
    is a sliding-window view of the text for comparing two suffixes.
    """

    keys: np.ndarray
    lengths: np.ndarray
    targets: np.ndarray
    first_samples: np.ndarray
    last_samples: np.ndarray
    entries: np.ndarray
    suffixes: np.ndarray

    @classmethod
    def build(cls, strings: Ragged, collection_ids: np.ndarray) -> "RunLengthIndex":
        """Build an index over one or more byte strings. Collection ids must be consecutive and start at 0."""
        text = np.insert(strings.values.astype(np.int16) + 1, strings.offsets[1:], END)
        text_collection_ids = np.repeat(
            collection_ids.astype(np.int64), strings.lengths + 1
        )
        order = suffix_array(text, text_collection_ids)
        bwt = text_collection_ids[order] << SYMBOL_BITS | text[order - 1]
        offsets = run_offsets(bwt)
        run_order = np.argsort(bwt[offsets[:-1]], kind="stable")
        run_starts = offsets[run_order]
        lengths = np.diff(offsets)[run_order]
        keys = bwt[run_starts] << ROW_BITS | run_starts
        max_length = int(strings.lengths.max()) + 1
        return cls(
            keys,
            lengths,
            lengths_to_offsets(lengths)[:-1],
            order[run_starts],
            order[run_starts + lengths - 1],
            run_offsets(keys >> (ROW_BITS + SYMBOL_BITS))[:-1],
            sliding_window_view(np.pad(text, (0, max_length)), max_length),
        )

    def matching_statistics(
        self, patterns: Ragged, collection_ids: np.ndarray, min_length: int = 0
    ) -> np.ndarray:
        """Return the length of the longest match starting at each pattern byte, within the pattern's collection.

        Patterns are scanned right to left. Each tracks one BWT row, that row's text position and the current match
        length. A scan stops early, leaving 0 for the remaining bytes, once no match starting further left can be
        `min_length` bytes long.
        """
        statistics = np.zeros(len(patterns.values), np.int32)
        runs = self.entries[collection_ids]
        rows = self._first_rows(runs)
        positions = self.first_samples[runs]
        match_lengths = np.zeros(len(runs), np.int64)
        starts = patterns.starts
        remaining = patterns.lengths
        while len(
            active := np.flatnonzero(
                (remaining > 0) & (remaining + match_lengths >= min_length)
            )
        ):
            remaining[active] -= 1
            indices = starts[active] + remaining[active]
            symbol_keys = (
                (collection_ids[active].astype(np.int64) << SYMBOL_BITS)
                + patterns.values[indices]
                + 1
            )
            state = self._prepend(
                symbol_keys, rows[active], positions[active], match_lengths[active]
            )
            rows[active], positions[active], match_lengths[active] = state
            statistics[indices] = match_lengths[active]
        return statistics

    def _first_rows(self, runs: np.ndarray) -> np.ndarray:
        return self.keys[runs] & ((1 << ROW_BITS) - 1)

    def _prepend(
        self,
        symbol_keys: np.ndarray,
        rows: np.ndarray,
        positions: np.ndarray,
        lengths: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Extend each match left by one symbol. On a mismatch, first jump to the best-matching run boundary."""
        next_run = np.searchsorted(
            self.keys, symbol_keys << ROW_BITS | rows, side="right"
        )
        above = np.maximum(next_run - 1, 0)
        below = np.minimum(next_run, len(self.keys) - 1)
        has_above = (next_run > 0) & (self.keys[above] >> ROW_BITS == symbol_keys)
        has_below = (next_run < len(self.keys)) & (
            self.keys[below] >> ROW_BITS == symbol_keys
        )
        runs = above.copy()
        offsets = rows - self._first_rows(above)
        found = has_above | has_below

        mismatches = np.flatnonzero(
            found & ~(has_above & (offsets < self.lengths[above]))
        )
        up = self.last_samples[above[mismatches]]
        down = self.first_samples[below[mismatches]]
        lcp_up = np.where(
            has_above[mismatches],
            self._common(up, positions[mismatches], lengths[mismatches]),
            -1,
        )
        lcp_down = np.where(
            has_below[mismatches],
            self._common(down, positions[mismatches], lengths[mismatches]),
            -1,
        )
        jump_down = lcp_down > lcp_up
        runs[mismatches] = np.where(jump_down, below[mismatches], above[mismatches])
        offsets[mismatches] = np.where(
            jump_down, 0, self.lengths[above[mismatches]] - 1
        )
        positions[mismatches], lengths[mismatches] = np.where(
            jump_down, down, up
        ), np.maximum(lcp_up, lcp_down)

        return (
            np.where(found, self.targets[runs] + offsets, rows),
            positions - found,
            np.where(found, lengths + 1, 0),
        )

    def _common(
        self, left: np.ndarray, right: np.ndarray, limit: np.ndarray
    ) -> np.ndarray:
        """Return the longest common prefix (LCP) length of the suffixes at two positions, capped at `limit`."""
        suffixes = self.suffixes[:, : limit.max(initial=0) + 1]
        differs = suffixes[left] != suffixes[right]
        differs[:, -1] = True
        return np.minimum(differs.argmax(axis=1), limit)

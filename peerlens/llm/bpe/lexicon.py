"""A minimal acyclic finite-state transducer (FST) that maps words to token ids.

Words share prefixes as in a trie. Each id is emitted on the earliest arc that determines it, so words with a common
suffix usually have the same remaining output and can share suffix states too.
"""

from bisect import bisect_right
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import chain
from operator import itemgetter
from os.path import commonprefix

import numpy as np

from peerlens.llm.arrays import Ragged, lengths_to_offsets

END_OF_WORD = 256
NUM_LABELS = 257
CELL_DTYPE = np.dtype("<i4")


def compile_lexicon(entries: Mapping[bytes, Sequence[int]]) -> bytes:
    """Build and serialize the minimal FST that maps exactly the given words to their token ids."""
    sorted_entries = sorted(
        ((*word, END_OF_WORD), tuple(ids)) for word, ids in entries.items()
    )
    words = [word for word, _ in sorted_entries]
    outputs = [ids for _, ids in sorted_entries]
    states: dict[tuple, int] = {(): 0}

    def build_state(start: int, stop: int, depth: int, n_emitted: int) -> int:
        """Build the state for words sharing a prefix of length `depth`, deduplicating states with identical arcs."""
        arcs = []
        while start < stop:
            label = words[start][depth]
            group_stop = bisect_right(words, label, start, stop, key=itemgetter(depth))
            output_prefix = (
                outputs[start]
                if group_stop == start + 1
                else commonprefix(outputs[start:group_stop])
            )
            target = (
                0
                if label == END_OF_WORD
                else build_state(start, group_stop, depth + 1, len(output_prefix))
            )
            arcs.append((label, target, output_prefix[n_emitted:]))
            start = group_stop
        return states.setdefault(tuple(arcs), len(states))

    root = build_state(0, len(words), 0, 0)
    arcs = [
        (state * NUM_LABELS + label, target, ids)
        for state_arcs, state in states.items()
        for label, target, ids in state_arcs
    ]
    # Append a sentinel arc that never matches to keep binary search results in bounds.
    keys, targets, ids = zip(*arcs, (np.iinfo(CELL_DTYPE).max, 0, ()))
    offsets = lengths_to_offsets(
        np.array([len(arc_output) for arc_output in ids])
    ).tolist()
    return np.fromiter(
        chain([root, len(keys)], keys, targets, offsets, *ids), CELL_DTYPE
    ).tobytes()


@dataclass(frozen=True)
class Lexicon:
    """An FST stored as arcs sorted by state * 257 + label, each with a target state and output token ids."""

    root: int
    keys: np.ndarray
    targets: np.ndarray
    outputs: Ragged

    @classmethod
    def open(cls, path: str) -> "Lexicon":
        """Memory-map a compiled lexicon. Processes on the same host share its pages, and no parsing is needed."""
        data = np.asarray(np.memmap(path, CELL_DTYPE, mode="r"))
        root, n_arcs = map(int, data[:2])
        keys, targets, offsets, ids = np.split(
            data[2:], [n_arcs, 2 * n_arcs, 3 * n_arcs + 1]
        )
        return cls(root, keys, targets, Ragged(ids, offsets))

    def look_up(self, words: Ragged) -> tuple[Ragged, np.ndarray]:
        """Return each word's token ids (empty if missing) and a mask of the words found, using vectorized traversal."""
        labels = np.insert(
            words.values.astype(CELL_DTYPE), words.offsets[1:], END_OF_WORD
        )
        active_rows = np.arange(len(words))
        positions = words.starts + active_rows
        states = np.full(len(words), self.root, CELL_DTYPE)
        in_lexicon = np.zeros(len(words), bool)
        row_ids = [active_rows[:0]]
        visited_arcs = [active_rows[:0]]
        while len(active_rows):
            label = labels[positions]
            lookup_keys = states * NUM_LABELS + label
            arcs = np.searchsorted(self.keys, lookup_keys)
            has_arc = self.keys[arcs] == lookup_keys
            row_ids.append(active_rows[has_arc])
            visited_arcs.append(arcs[has_arc])
            in_lexicon[active_rows[has_arc & (label == END_OF_WORD)]] = True
            is_active = has_arc & (label != END_OF_WORD)
            active_rows = active_rows[is_active]
            positions = positions[is_active] + 1
            states = self.targets[arcs[is_active]]
        row_ids = np.concatenate(row_ids)
        visited_arcs = np.concatenate(visited_arcs)
        is_accepted = in_lexicon[row_ids]
        emitted = self.outputs.take(visited_arcs[is_accepted])
        return (
            Ragged.gather(
                np.repeat(row_ids[is_accepted], emitted.lengths),
                emitted.values,
                len(words),
            ),
            in_lexicon,
        )

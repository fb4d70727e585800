"""Byte-level BPE vocabulary and exact merge algorithm."""

import heapq
import json
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa

from peerlens.llm.arrays import Ragged

# Words of up to this many bytes use vectorized merging; longer words are merged individually using a heap.
MAX_SHORT_WORD_LENGTH = 64
NO_MERGE = np.iinfo(np.int32).max


@dataclass(frozen=True)
class Vocabulary:
    """Token and merge lookup tables for byte-level BPE.

    `pairs` holds the sorted merge keys (left id * 2 ** 32 + right id), and `ranks` holds the corresponding ranks.
    `merged` maps each rank to the resulting token id. `spellings` maps each token id to its bytes.
    """

    byte_ids: np.ndarray
    pairs: np.ndarray
    ranks: np.ndarray
    merged: np.ndarray
    spellings: Ragged
    special_ids: dict[bytes, int]

    @classmethod
    def from_file(cls, path: str) -> "Vocabulary":
        """Load a `tokenizer.json`, ignoring its truncation, padding and post-processing settings."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        _require_plain_byte_level(config, path)
        token_to_id = config["model"]["vocab"]
        char_to_byte = _byte_alphabet()
        special_ids = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        id_to_bytes = [b""] * (max(*token_to_id.values(), *special_ids.values()) + 1)
        for token, token_id in token_to_id.items():
            if token.encode() not in special_ids:
                id_to_bytes[token_id] = bytes(map(char_to_byte.get, token))
        for token_bytes, token_id in special_ids.items():
            id_to_bytes[token_id] = token_bytes
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        ]
        pairs = np.array(
            [token_to_id[left] << 32 | token_to_id[right] for left, right in merges],
            np.int64,
        )
        ranks = np.argsort(pairs)
        return cls(
            np.array(
                [
                    token_to_id[character]
                    for character in sorted(char_to_byte, key=char_to_byte.get)
                ],
                np.int32,
            ),
            np.append(pairs[ranks], np.iinfo(np.int64).max),
            np.append(ranks, NO_MERGE).astype(np.int32),
            np.array([token_to_id[left + right] for left, right in merges], np.int32),
            Ragged.of_bytes(pa.array(id_to_bytes, pa.binary())),
            special_ids,
        )

    def merge(self, words: Ragged) -> Ragged:
        """Encode each word's bytes as token ids by merging the leftmost lowest-rank pair until no merge applies."""
        row_ids, ids = self._merge_short(words)
        for row in np.flatnonzero(words.lengths > MAX_SHORT_WORD_LENGTH):
            ids.append(self._merge_long(words[row]))
            row_ids.append(np.full(len(ids[-1]), row))
        return Ragged.gather(np.concatenate(row_ids), np.concatenate(ids), len(words))

    def spell(self, ids: Ragged) -> Ragged:
        """Decode each row of token ids to bytes, skipping unknown ids."""
        ids = ids.where((ids.values >= 0) & (ids.values < len(self.spellings)))
        tokens = self.spellings.take(ids.values.astype(np.int64))
        return Ragged(tokens.values, tokens.offsets[ids.offsets])

    def _ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left.astype(np.int64) << 32 | right
        indices = np.searchsorted(self.pairs, pairs)
        return np.where(self.pairs[indices] == pairs, self.ranks[indices], NO_MERGE)

    def _merge_short(self, words: Ragged) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Merge equal-length words as a matrix. Each merge removes one token, moving the word to the next batch."""
        row_ids = []
        output_ids = []
        lengths = words.lengths
        rows = np.zeros(0, np.int64)
        ids = np.zeros((0, MAX_SHORT_WORD_LENGTH), np.int32)
        for width in range(MAX_SHORT_WORD_LENGTH, 0, -1):
            new_rows = np.flatnonzero(lengths == width)
            rows = np.concatenate([rows, new_rows])
            ids = np.vstack(
                [
                    ids,
                    self.byte_ids[
                        words.values[words.starts[new_rows, None] + np.arange(width)]
                    ],
                ]
            )
            ranks = np.full(ids.shape, NO_MERGE, np.int32)
            ranks[:, :-1] = self._ranks_of(ids[:, :-1], ids[:, 1:])
            merge_positions = ranks.argmin(axis=1)
            min_ranks = ranks[np.arange(len(merge_positions)), merge_positions]
            is_done = min_ranks == NO_MERGE
            row_ids.append(np.repeat(rows[is_done], width))
            output_ids.append(ids[is_done].ravel())
            rows = rows[~is_done]
            ids = ids[~is_done]
            merge_positions = merge_positions[~is_done]
            ids = np.where(
                np.arange(width - 1) < merge_positions[:, None], ids[:, :-1], ids[:, 1:]
            )
            ids[np.arange(len(merge_positions)), merge_positions] = self.merged[
                min_ranks[~is_done]
            ]
        return row_ids, output_ids

    def _merge_long(self, word: np.ndarray) -> np.ndarray:
        """Merge an n-byte word in O(n log n) time using a heap and a doubly linked list."""
        ids = self.byte_ids[word].tolist()
        end = len(word)
        heap = []
        next_index = list(range(1, end + 1))
        prev_index = list(range(-1, end))

        def push_candidate(left: int) -> None:
            if left >= 0 and (right := next_index[left]) < end:
                pair = ids[left] << 32 | ids[right]
                if self.pairs[index := self.pairs.searchsorted(pair)] == pair:
                    heapq.heappush(
                        heap,
                        (int(self.ranks[index]), left, right, ids[left], ids[right]),
                    )

        for position in range(end):
            push_candidate(position)
        while heap:
            rank, left, right, *expected_ids = heapq.heappop(heap)
            if [ids[left], ids[right]] == expected_ids:
                ids[left], ids[right] = int(self.merged[rank]), None
                next_index[left] = next_index[right]
                prev_index[next_index[left]] = left
                push_candidate(prev_index[left])
                push_candidate(left)
        return np.array(
            [token_id for token_id in ids if token_id is not None], np.int32
        )


def _byte_alphabet() -> dict[str, int]:
    """Map token characters to bytes. Visible Latin-1 maps to itself; other bytes use code points from U+0100 up."""
    remapped_bytes = [
        byte for byte in range(256) if not chr(byte).isprintable() or byte == ord(" ")
    ]
    return {
        chr(256 + remapped_bytes.index(byte) if byte in remapped_bytes else byte): byte
        for byte in range(256)
    }


def _require_plain_byte_level(config: dict, path: str) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[option]
            for token in config["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer.")

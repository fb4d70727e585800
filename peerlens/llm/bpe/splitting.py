"""Pre-tokenize text into the words that byte-level BPE encodes independently.

A word is a run of letters, numbers or other symbols, with an optional leading space; an English contraction suffix;
a run of whitespace, excluding its last character if text follows; or a special token.
"""

import re
import sys
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cache

import numpy as np
from tokenizers import Regex, normalizers

from peerlens.llm.arrays import Ragged, run_start_mask

MARK, LETTER, NUMBER, SPACE = range(4)
# Suffixes that form a single word with a preceding apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
SURROGATES = range(0xD800, 0xE000)


@cache
def character_kinds() -> np.ndarray:
    """Classify every code point using the Unicode tables of `tokenizers`, which defines the tokenizer format."""
    kinds = np.full(sys.maxunicode + 1, MARK, np.uint8)
    all_chars = (
        np.delete(np.arange(len(kinds), dtype="<u4"), SURROGATES)
        .tobytes()
        .decode("utf-32-le")
    )
    for kind, exclude_pattern in (
        (LETTER, r"\P{L}+"),
        (NUMBER, r"\P{N}+"),
        (SPACE, r"\S+"),
    ):
        kinds[
            _code_points(
                normalizers.Replace(Regex(exclude_pattern), "").normalize_str(all_chars)
            )
        ] = kind
    return kinds


def compile_special_token_pattern(tokens: Iterable[bytes]) -> re.Pattern[bytes] | None:
    """Compile a regex that matches special tokens, preferring the longest. Return None if there are no tokens."""
    pattern = b"|".join(map(re.escape, sorted(tokens, key=len, reverse=True)))
    return re.compile(pattern) if pattern else None


@dataclass(frozen=True)
class PreTokenizer:
    kinds: np.ndarray
    special_tokens: re.Pattern[bytes] | None

    def split(self, texts: Ragged) -> tuple[Ragged, np.ndarray]:
        """Split valid UTF-8 texts into words. Also return each text's word offset, followed by the total word count."""
        raw = texts.values.tobytes()
        byte_offsets = np.append(np.flatnonzero(texts.values & 0xC0 != 0x80), len(raw))
        special_ranges = np.searchsorted(
            byte_offsets, self._special_ranges(raw, texts.offsets)
        )
        # Words never cross a text or special-token boundary.
        hard_boundaries = np.zeros(len(byte_offsets), bool)
        hard_boundaries[np.searchsorted(byte_offsets, texts.offsets)] = True
        hard_boundaries[special_ranges.ravel()] = True
        word_boundaries = self._cuts(_code_points(raw.decode()), hard_boundaries)
        for start, stop in special_ranges:
            word_boundaries[start + 1 : stop] = False
        offsets = byte_offsets[word_boundaries]
        return Ragged(texts.values, offsets), np.searchsorted(offsets, texts.offsets)

    def _special_ranges(self, raw: bytes, offsets: np.ndarray) -> np.ndarray:
        ranges = []
        if self.special_tokens and self.special_tokens.search(raw):
            for start, stop in zip(offsets, offsets[1:]):
                ranges += [
                    match.span()
                    for match in self.special_tokens.finditer(raw, start, stop)
                ]
        return np.array(ranges, np.int64).reshape(-1, 2)

    def _cuts(self, code_points: np.ndarray, hard_boundaries: np.ndarray) -> np.ndarray:
        """Return a boundary mask that is true at the start of each word and after the last character."""
        kinds = self.kinds[code_points]
        word_boundaries = np.append(run_start_mask(kinds), True)
        is_last_space = (
            (kinds[:-1] == SPACE) & (kinds[1:] != SPACE) & ~hard_boundaries[1:-1]
        )
        word_boundaries[:-2] |= is_last_space
        word_boundaries[1:-1] &= ~(is_last_space & (code_points[:-1] == ord(" ")))
        word_boundaries |= hard_boundaries
        apostrophes = np.flatnonzero(word_boundaries[:-1] & (code_points == ord("'")))
        for suffix in CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(suffix, start=1):
                matches = matches[~hard_boundaries[matches + offset]]
                matches = matches[code_points[matches + offset] == ord(letter)]
            word_boundaries[matches + 1], word_boundaries[matches + 1 + len(suffix)] = (
                False,
                True,
            )
        return word_boundaries


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")

"""PartEnum signatures of words (Arasu, Ganti and Kaushik, 2006).

A word is encoded as a binary vector with a dimension for the first, second, third... occurrence of each letter. A
substitution changes two dimensions, and an insertion just one. The dimensions are hashed into partitions, each
subdivided into pieces. Two vectors within Hamming distance 2 differ in at most `left_out` pieces of some partition, so
they match on a subset that omits that many pieces. Each such subset gives a signature, so words that are one edit apart
always share at least one.
"""

import math
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import DataFrame

from peerlens.llm.frames import compute_once

HAMMING_DISTANCE = 2


@dataclass(frozen=True)
class PartEnum:
    """A signature scheme. More `pieces` per partition give more signatures per word and fewer words per signature."""

    partitions: int = 1
    pieces: int = 4

    def __post_init__(self) -> None:
        if self.partitions < 1 or self.pieces <= self.left_out:
            raise ValueError(
                f"There must be more than {HAMMING_DISTANCE} pieces in all."
            )

    @property
    def left_out(self) -> int:
        """The number of pieces a signature omits: the maximum Hamming distance in the best-matching partition."""
        return math.ceil((HAMMING_DISTANCE + 1) / self.partitions) - 1

    @property
    def subsets(self) -> list[tuple[int, ...]]:
        """The indices of the pieces that each signature covers."""
        partitions = (
            range(i * self.pieces, (i + 1) * self.pieces)
            for i in range(self.partitions)
        )
        return [
            subset
            for pieces in partitions
            for subset in combinations(pieces, self.pieces - self.left_out)
        ]

    @property
    def subsets_for_insertion(self) -> list[tuple[int, ...]]:
        """A greedy selection of `subsets` that covers Hamming distance 1: each piece is omitted by at least one."""
        selected = self.subsets[:1]
        while common_pieces := set(selected[0]).intersection(*selected):
            selected.append(
                min(
                    self.subsets,
                    key=lambda subset: len(common_pieces.intersection(subset)),
                )
            )
        return selected

    def project(self, words: DataFrame) -> DataFrame:
        """Return each `word` with its `projections`: for every piece, a hash of its nonzero dimensions."""
        occurrences_sql = (
            "sequence(1, length(word) - length(replace(word, letter, '')))"
        )
        letter_sql = (
            f"letter -> transform({occurrences_sql}, nth -> xxhash64(letter, nth))"
        )
        vectors = compute_once(
            words,
            dimensions=f"flatten(transform(array_distinct(split(word, '')), {letter_sql}))",
        )
        n_pieces = self.partitions * self.pieces
        hash_exprs = (
            f"aggregate(dimensions, 0L, (total, one) -> if(pmod(one, {n_pieces}) = {piece}, total ^ one, total))"
            for piece in range(n_pieces)
        )
        return vectors.selectExpr(
            "word", f"array({', '.join(hash_exprs)}) AS projections"
        )

    def sign(self, projected: DataFrame) -> DataFrame:
        """Return one row per `word` and `signature`. `is_longer` marks rows that match words one letter shorter.

        A signature includes the length of a pair's shorter word, so words of incompatible lengths are never joined.
        """

        def build_entry_sql(subset: tuple[int, ...], is_longer: bool) -> str:
            hash_args = ", ".join(f"{piece}, projections[{piece}]" for piece in subset)
            return (
                f"xxhash64(length(word) - {int(is_longer)}, {hash_args}), {is_longer}"
            )

        entries = [build_entry_sql(subset, False) for subset in self.subsets]
        entries += [
            build_entry_sql(subset, True) for subset in self.subsets_for_insertion
        ]
        return projected.selectExpr(
            "word",
            f"stack({len(entries)}, {', '.join(entries)}) AS (signature, is_longer)",
        )

"""Detection of periodic word runs using Lyndon roots.

By the runs theorem (Bannai et al., 2017), under one of two opposite orderings of the words, some rotation of a run's
period is the longest Lyndon word at its position. Each position therefore gives one candidate period per ordering, and
forward and backward longest common extensions determine its extent. Texts are independent, so no shuffle is needed.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from peerlens.llm.arrays import (
    Ragged,
    range_coverage_mask,
    expand_ranges,
    lengths_to_offsets,
)
from peerlens.llm.frames import map_texts, quoted
from peerlens.llm.periodic.lyndon import compute_lyndon_arrays

RUN_FIELDS = ("start", "length", "period")
RUNS_TYPE = "array<struct<start: long, length: long, period: long>>"
COMPARISONS_AT_ONCE = 1 << 20


def collapse_runs(
    docs: DataFrame,
    min_repeats: int = 4,
    min_words: int = 6,
    text_col: str = "text",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Collapse each run to its first period, and add `runs`, `n_words` and `n_removed` for the original text.

    Words are split on ASCII whitespace, compared exactly and indexed from 0. A run is a maximal periodic span of at
    least `min_words` words and at least `min_repeats` times its smallest period. `runs` lists the `start`, `length`
    and `period` of each, sorted by start and then period; runs may overlap and nest. A word and its preceding
    whitespace are removed if it lies in any run after that run's first period. All other characters are preserved.

    Null text is treated as empty, and long texts are not truncated. Rows are processed independently, so ids, ties
    and duplicate rows have no effect. Empty input returns an empty DataFrame. The result includes the `keep` columns
    (all by default); the text and the added columns replace any of the same name.
    """
    if min_repeats < 2:
        raise ValueError("A run has its period at least twice.")

    def collapse_batch(column: pa.Array) -> list[pa.Array]:
        texts = Ragged.of_bytes(column)
        words, word_ends = _encode_words(texts)
        start, period, length = find_runs(words, min_repeats, min_words)
        rows = words.row_at(start)
        run_structs = pa.StructArray.from_arrays(
            [start - words.offsets[rows], length, period], RUN_FIELDS
        )
        dropped_words = Ragged(
            range_coverage_mask(start + period, start + length, len(words.values)),
            words.offsets,
        )
        dropped_bytes = range_coverage_mask(
            word_ends[start + period - 1],
            word_ends[start + length - 1],
            len(texts.values),
        )
        return [
            texts.where(~dropped_bytes).to_binary().view(pa.string()),
            pa.ListArray.from_arrays(
                lengths_to_offsets(np.bincount(rows, minlength=len(texts))).astype(
                    np.int32
                ),
                run_structs,
            ),
            pa.array(words.lengths),
            pa.array(dropped_words.sums(np.int64)),
        ]

    schema = (
        f"{quoted(text_col)} string, runs {RUNS_TYPE}, n_words long, n_removed long"
    )
    return map_texts(docs, [quoted(text_col)], collapse_batch, schema, keep)


def most_repeated_run(runs: str) -> str:
    """Build SQL for the run with the highest exact length-to-period ratio: the first on a tie, null if there are none."""
    is_better = "run.length * best.period > best.length * run.period"
    return (
        f"aggregate({runs}, get({runs}, 0), (best, run) -> if({is_better}, run, best))"
    )


def find_runs(words: Ragged, min_repeats: int, min_words: int) -> np.ndarray:
    """Return the starts, periods and lengths of the runs in rows of word ids. Starts index the flattened values."""
    row_indices, runs = words.owners(), []
    for symbols in (words.values, -words.values):
        lyndon = compute_lyndon_arrays(Ragged(symbols, words.offsets))
        # All Lyndon roots of a run yield the same run, so only the first is extended.
        roots = np.flatnonzero(~lyndon.is_echo)
        period = lyndon.length[roots]
        row = row_indices[roots]
        forward_lce = longest_common_extension(
            words.values,
            roots,
            roots + period,
            words.offsets[row + 1] - roots - period,
            1,
        )
        backward_lce = longest_common_extension(
            words.values, roots - 1, roots + period - 1, roots - words.offsets[row], -1
        )
        length = backward_lce + period + forward_lce
        is_run = length >= np.maximum(min_repeats * period, min_words)
        runs.append(np.stack([roots - backward_lce, period, length])[:, is_run])
    return np.unique(np.concatenate(runs, axis=1), axis=1)


def longest_common_extension(
    values: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    max_lengths: np.ndarray,
    step: int,
) -> np.ndarray:
    """Return the match length from each pair of `left` and `right` positions in direction `step`, up to `max_lengths`.

    Most pairs mismatch immediately. The rest are compared in blocks of doubling size, so each pair costs about twice
    its match length.
    """
    match_lengths = np.zeros(len(left), np.int64)
    width = 1
    active = np.flatnonzero(max_lengths > 0)
    active = active[values[left[active]] == values[right[active]]]
    while len(active):
        width = max(min(2 * width, COMPARISONS_AT_ONCE // len(active)), 1)
        widths = np.minimum(max_lengths[active] - match_lengths[active], width)
        pair = np.repeat(active, widths)
        distance = expand_ranges(match_lengths[active], widths)
        is_mismatch = (
            values[left[pair] + step * distance]
            != values[right[pair] + step * distance]
        )
        block_ends = match_lengths[active] + widths
        match_lengths[active] = block_ends
        np.minimum.at(match_lengths, pair[is_mismatch], distance[is_mismatch])
        active = active[
            (match_lengths[active] == block_ends) & (block_ends < max_lengths[active])
        ]
    return match_lengths


def _encode_words(texts: Ragged) -> tuple[Ragged, np.ndarray]:
    """Dictionary-encode each text's words, returning collision-free word ids and each word's end byte offset."""
    is_word_byte = (texts.values != 0x20) & (
        (texts.values < 0x09) | (texts.values > 0x0D)
    )
    rows, starts, stops = Ragged(is_word_byte, texts.offsets).true_runs()
    word_bytes = Ragged(
        texts.values[is_word_byte], lengths_to_offsets(stops - starts)
    ).to_binary()
    word_ids = word_bytes.dictionary_encode().indices.to_numpy()
    return (
        Ragged(word_ids, lengths_to_offsets(np.bincount(rows, minlength=len(texts)))),
        stops + texts.offsets[rows],
    )

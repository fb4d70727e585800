import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from peerlens.llm.arrays import (
    CHUNK_BYTES,
    Ragged,
    Words,
    chunks,
    range_coverage_mask,
    window_hashes,
)
from tests.llm.corpus import split_words

texts = st.lists(
    st.none() | st.text(" \t\n\x0b\x0c\r\x1c\xa0abé\0", max_size=12), max_size=6
)


@settings(deadline=None)
@given(texts)
def test_splits_words_on_ascii_whitespace_and_text_boundaries(texts):
    text_bytes = Ragged.of_bytes(pa.array(["skipped", *texts], pa.string())[1:])
    words = Words.of(text_bytes)
    decoded = [
        text_bytes.values[start:stop].tobytes().decode()
        for start, stop in zip(words.starts, words.stops)
    ]
    assert decoded == [word for text in texts for word in split_words(text)]
    assert words.hashes.lengths.tolist() == [len(split_words(text)) for text in texts]
    assert (
        len(set(words.hashes.values))
        == len(set(decoded))
        == len(set(zip(decoded, words.hashes.values)))
    )


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 20), st.integers(0, 20)).map(sorted), max_size=8)
)
def test_coverage_mask_is_union_of_ranges(ranges):
    starts, stops = np.array(ranges, np.int64).reshape(-1, 2).T
    assert range_coverage_mask(starts, stops, 20).tolist() == [
        any(a <= i < b for a, b in ranges) for i in range(20)
    ]


@settings(deadline=None)
@given(st.lists(st.integers(1, 2), max_size=40), st.integers(1, 9))
def test_window_hashes_match_iff_windows_are_equal(values, width):
    windows = [tuple(values[i : i + width]) for i in range(len(values) - width + 1)]
    hashes = window_hashes(np.array(values, np.uint64), width).tolist()
    assert len(hashes) == len(windows)
    assert len(set(hashes)) == len(set(windows)) == len(set(zip(hashes, windows)))


def test_chunks_are_bounded_without_splitting_rows():
    rows = ["x" * (CHUNK_BYTES // 3)] * 7 + [None, "y" * (2 * CHUNK_BYTES), ""]
    batches = list(
        chunks(
            [
                pa.record_batch({"text": rows}),
                pa.record_batch({"text": pa.array([], pa.string())}),
            ]
        )
    )
    assert [len(batch) for batch in batches] == [3, 3, 3, 1]
    assert [row for batch in batches for row in batch["text"].to_pylist()] == rows

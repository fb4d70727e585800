"""Test Lyndon arrays and periodic runs against brute-force definitions. All texts are synthetic."""

import hashlib
import itertools
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from peerlens.llm.arrays import Ragged
from peerlens.llm.periodic import runs
from peerlens.llm.periodic.lyndon import compute_lyndon_arrays
from peerlens.llm.periodic.runs import collapse_runs, find_runs
from peerlens.llm.queries import run_report
from tests.compare import assert_same_rows
from tests.llm.corpus import make_df, generate_words, split_words

SHORT_ROWS = [
    list(row)
    for length in range(9)
    for row in itertools.product(range(3), repeat=length)
]
REPETITIVE_ROW_STRATEGY = st.recursive(
    st.lists(st.integers(0, 3), max_size=4),
    lambda children: st.builds(
        lambda rows, repeats: sum(rows, []) * repeats,
        st.lists(children, max_size=3),
        st.integers(1, 4),
    ),
    max_leaves=8,
).map(lambda row: row[:150])


def to_ragged(rows):
    return Ragged.of_lists(pa.array(rows, pa.list_(pa.int32())))


def longest_lyndon_word(row):
    return max(
        n
        for n in range(1, len(row) + 1)
        if all(row[:n] < row[i:n] + row[:i] for i in range(1, n))
    )


def brute_force_runs(words, min_repeats=4, min_words=6):
    """Return (start, length, period) for each run, trying every period and keeping the smallest per span."""
    period_by_span = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        for is_match, group in itertools.groupby(
            a == b for a, b in zip(words, words[period:])
        ):
            count = len(list(group))
            if is_match:
                period_by_span.setdefault((start, count + period), period)
            start += count
    candidates = (
        (start, length, period) for (start, length), period in period_by_span.items()
    )
    return sorted(
        run for run in candidates if run[1] >= max(min_words, min_repeats * run[2])
    )


def assert_runs_match_brute_force(rows, min_repeats, min_words):
    words = to_ragged(rows)
    expected = [
        (offset + start, period, length)
        for offset, row in zip(words.offsets, rows)
        for start, length, period in brute_force_runs(row, min_repeats, min_words)
    ]
    assert list(map(tuple, find_runs(words, min_repeats, min_words).T)) == sorted(
        expected
    )


def test_lyndon_arrays_match_brute_force_on_all_short_rows():
    expected = [
        longest_lyndon_word(row[start:])
        for row in SHORT_ROWS
        for start in range(len(row))
    ]
    assert compute_lyndon_arrays(to_ragged(SHORT_ROWS)).length.tolist() == expected


@settings(deadline=None, max_examples=300)
@given(REPETITIVE_ROW_STRATEGY)
def test_lyndon_word_ends_at_next_smaller_suffix(row):
    lengths = [
        next(j for j in range(i + 1, len(row) + 1) if row[j:] < row[i:]) - i
        for i in range(len(row))
    ]
    actual = compute_lyndon_arrays(to_ragged([row]))
    assert actual.length.tolist() == lengths
    assert actual.is_echo.tolist() == [
        i >= n and row[i - n : i] == row[i : i + n] for i, n in enumerate(lengths)
    ]


@pytest.mark.parametrize(("min_repeats", "min_words"), [(2, 1), (3, 4), (4, 6)])
def test_runs_match_brute_force_on_all_short_rows(min_repeats, min_words):
    assert_runs_match_brute_force(SHORT_ROWS, min_repeats, min_words)


@settings(deadline=None, max_examples=300)
@given(st.lists(REPETITIVE_ROW_STRATEGY, max_size=3), st.integers(2, 4))
def test_nested_and_overlapping_runs(rows, min_repeats):
    assert_runs_match_brute_force(rows, min_repeats, 3)


def test_fibonacci_and_thue_morse_words_with_small_batches(monkeypatch):
    monkeypatch.setattr(runs, "COMPARISONS_AT_ONCE", 16)
    fibonacci, previous = [0, 1], [0]
    while len(fibonacci) < 900:
        fibonacci, previous = fibonacci + previous, fibonacci
    assert_runs_match_brute_force(
        [fibonacci, [n.bit_count() % 2 for n in range(1024)]], 2, 1
    )


def test_collapse_runs_matches_brute_force(spark):
    rng = random.Random(1)
    texts = [None, "", " \n", "ha " * 5, "ha " * 6, "Ha ha " * 3, "é é " * 7]
    for _ in range(200):
        units = (
            rng.choices(["a", "b", "é", "ab"], k=rng.randint(1, 4)) * rng.randint(1, 7)
            for _ in range(3)
        )
        words = sum(units, []) * rng.choice([1, 1, 4])
        texts.append(
            "".join(word + rng.choice([" ", " ", "\n", "\t\r "]) for word in words)
        )
    rows = [*enumerate(texts), (4, texts[4]), (None, texts[9])]
    expected = []
    for doc_id, text in rows:
        words = split_words(text)
        expected_runs = sorted(
            brute_force_runs(words), key=lambda run: (run[0], run[2])
        )
        dropped = {
            i
            for start, length, period in expected_runs
            for i in range(start + period, start + length)
        }
        remaining_words = [word for i, word in enumerate(words) if i not in dropped]
        expected.append(
            (doc_id, remaining_words, expected_runs, len(words), len(dropped))
        )
    result = collapse_runs(make_df(spark, rows)).collect()
    assert_same_rows(
        [
            (row[0], split_words(row.text), list(map(tuple, row.runs)), *row[3:])
            for row in result
        ],
        expected,
    )


def test_preserves_whitespace_outside_runs_and_handles_column_collisions(spark):
    docs = make_df(
        spark,
        [(" Go\t\tno no\nno no no no\n\nend ", "x", "y")],
        "`a.b` string, Runs string, text string",
    )
    result = collapse_runs(docs, text_col="a.b")
    assert result.columns == ["text", "a.b", "runs", "n_words", "n_removed"]
    assert result.collect() == [("y", " Go\t\tno\n\nend ", [(1, 6, 1)], 8, 5)]
    assert collapse_runs(make_df(spark, [])).collect() == []
    assert collapse_runs(make_df(spark, [(1, None)])).collect() == [(1, "", [], 0, 0)]


def test_very_long_texts(spark):
    unit = " ".join(generate_words(random.Random(2), 50_000))
    result = collapse_runs(
        make_df(spark, [(1, "x " * 400_000), (2, " ".join([unit] * 4))])
    )
    assert sorted(result.select("doc_id", "text", "runs").collect()) == [
        (1, "x ", [(0, 400_000, 1)]),
        (2, unit, [(0, 200_000, 50_000)]),
    ]


def test_report_selects_first_run_with_most_repeats(spark):
    def hash_texts(*texts):
        return [hashlib.sha256(text.encode()).hexdigest() for text in texts]

    report = run_report(
        make_df(spark, [(1, "a b " * 4 + "c d e " * 6 + "f " * 6), (2, None)])
    )
    expected = [
        (1, 3, 8, 18, 3, 6000, *hash_texts("0,8,2\n8,18,3\n26,6,1\n", "a b c d e f"))
    ]
    assert_same_rows(
        report.collect(),
        [*expected, (2, 0, None, None, None, None, *hash_texts("", ""))],
    )

"""Test exact deduplication against a brute-force reference that groups by full text. All texts are synthetic."""

import hashlib
import random
import re
import string
from collections import Counter, defaultdict

import pytest

from peerlens.llm import exact_duplicates
from peerlens.llm.exact_duplicates import (
    ChunkingConfig,
    drop_exact_duplicates,
    group_exact_duplicates,
)
from peerlens.llm.frames import store
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    assert_no_python_operators,
    make_df,
    get_physical_plan,
    generate_prose,
)

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def brute_force(rows, ignore_case=True):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[
            (text or "").translate(ASCII_LOWERCASE_TABLE if ignore_case else {})
        ].append(doc_id)
    expected_rows = []
    for text, ids in groups.items():
        ids.sort(key=lambda doc_id: (doc_id is not None, doc_id), reverse=True)
        digest = hashlib.sha256(text.encode()).hexdigest()
        expected_rows += [
            (doc_id, ids[0], len(ids), rank == 0, digest)
            for rank, doc_id in enumerate(ids)
        ]
    return expected_rows


def edge_case_rows():
    rng = random.Random(1)
    long_text = generate_prose(rng, 300)
    lines = generate_prose(rng, 4).split("\n")
    texts = [
        None,
        "",
        " ",
        ".",
        "..\n.",
        "Été",
        "été",
        "ÉTÉ",
        "K",
        "k",
        "K",
        "İ",
        "😀。" * 700,
        "x" * 5000,
    ]
    texts += [
        long_text,
        long_text.upper(),
        long_text.translate(ASCII_LOWERCASE_TABLE),
        long_text + " ",
        long_text[1:],
        long_text[:9000] + "#" + long_text[9001:],
    ]
    texts += ["\n".join(rng.choices(lines, k=rng.randint(1, 4))) for _ in range(150)]
    rows = list(zip(rng.sample(range(-50, 500), len(texts)), texts))
    return rows + [
        rows[14],
        (None, "k"),
        (None, "alone"),
        (None, "alone"),
        (900, "tie"),
        (900, "TIE"),
        (900, "other"),
    ]


@pytest.mark.parametrize(
    "chunking",
    [
        ChunkingConfig(),
        ChunkingConfig(mean_bytes=1),
        ChunkingConfig(10**9, max_phrases=2),
        ChunkingConfig(60, fingerprint_bits=1),
    ],
    ids=["default", "every phrase", "only forced cuts", "fingerprints collide"],
)
def test_duplicate_groups_match_brute_force(spark, chunking):
    rows = edge_case_rows()
    assert_same_rows(
        group_exact_duplicates(make_df(spark, rows), chunking=chunking).collect(),
        brute_force(rows),
    )


def test_case_sensitive_grouping(spark):
    rows = edge_case_rows()
    assert_same_rows(
        group_exact_duplicates(make_df(spark, rows), ignore_case=False).collect(),
        brute_force(rows, False),
    )


def test_chunks_are_lossless_bounded_and_stable_after_insertion(spark):
    text = generate_prose(random.Random(2), 500)
    texts = [text, f"A new beginning. {text}", "no cut. " * 50_000, "x" * 200_000, ""]
    chunks = dict(
        ChunkingConfig()
        .cut(make_df(spark, [[text] for text in texts], "text string"))
        .collect()
    )
    assert all(
        "".join(chunks[text]) == text and max(map(len, chunks[text])) <= 64 * 513
        for text in texts
    )
    # The insertion changes the first phrase, which can also remove the chunk boundary after it.
    assert (
        len(chunks[text]) > 20
        and chunks[text][2:] == chunks[texts[1]][-len(chunks[text]) + 2 :]
    )


def test_handles_very_long_text_and_skewed_duplicates(spark):
    long_text = generate_prose(random.Random(3), 20_000)
    rows = [(n, "The same." if n % 3 == 0 else f"Text {n}.") for n in range(6000)] + [
        (-1, long_text),
        (-2, long_text),
    ]
    assert_same_rows(
        group_exact_duplicates(make_df(spark, rows).repartition(8)).collect(),
        brute_force(rows),
    )


def test_handles_column_name_collisions_and_empty_input(spark):
    schema = (
        "`the id` string, `a.b` string, kept int, text int, chunks int, row_key int"
    )
    docs = make_df(spark, [("x", "A", 1, 2, 3, 4), ("y", "a", 5, 6, 7, 8)], schema)
    input_cols = ("the id", "a.b")
    grouped = group_exact_duplicates(
        docs, True, ChunkingConfig(), *input_cols, keep=docs.columns
    ).drop("text_sha256")
    assert grouped.columns == [
        *input_cols,
        "text",
        "chunks",
        "row_key",
        "keep_id",
        "group_size",
        "kept",
    ]
    assert_same_rows(
        grouped.collect(),
        [("x", "A", 2, 3, 4, "y", 2, False), ("y", "a", 6, 7, 8, "y", 2, True)],
    )
    assert drop_exact_duplicates(
        docs, True, ChunkingConfig(), *input_cols
    ).collect() == [("y", "a", 5, 6, 7, 8)]
    assert (
        group_exact_duplicates(make_df(spark, [])).collect()
        == drop_exact_duplicates(make_df(spark, [])).collect()
        == []
    )


def test_keeps_one_row_per_duplicate_group(spark):
    rows = edge_case_rows()
    deduplicated = drop_exact_duplicates(make_df(spark, rows)).collect()
    assert set(map(tuple, deduplicated)) <= set(rows)
    assert Counter(row.doc_id for row in deduplicated) == Counter(
        row[0] for row in brute_force(rows) if row[3]
    )


def test_plans_have_no_python_operators_or_text_shuffles(spark, monkeypatch):
    stored_dfs = []
    monkeypatch.setattr(
        exact_duplicates, "store", lambda df: stored_dfs.append(df) or store(df)
    )
    group_exact_duplicates(
        store(make_df(spark, edge_case_rows())),
        chunking=ChunkingConfig(fingerprint_bits=2),
    )
    assert len(stored_dfs) == 4
    for stored_df in stored_dfs:
        assert_no_python_operators(stored_df)
        assert not re.search(
            r"(hashpartitioning\(|keys=\[)[^\n]*\b(text|original)#",
            get_physical_plan(stored_df),
        )

import random
from collections import defaultdict

import pytest

from peerlens.llm import frames
from peerlens.llm.boilerplate import remove_shared_lines
from tests.compare import assert_same_rows
from tests.llm.corpus import assert_no_python_operators, make_df

SCHEMA = "doc_id long, text string, source string"


def test_removes_only_lines_on_enough_distinct_sites(spark):
    many_lines = [f"line {n}" for n in range(30_000)]
    cases = [
        (1, "a", "notice\nown\n\nnotice\ntwo sites", "own\n\ntwo sites", 2),
        (2, "b", "two sites\n\n  notice\r\n", "two sites\n\n", 1),
        (3, "", "notice", "", 1),
        (4, None, "two sites\nnotice\nNotice", "two sites\nNotice", 1),
        *[(5, "a", "own\nown\nnotice", "own\nown", 1)] * 3,
        (5, "c", "\n", "\n", 0),
        (
            None,
            "c",
            "\nnotice\n".join(many_lines),
            "\n".join(many_lines),
            len(many_lines) - 1,
        ),
        (None, "c", None, None, 0),
        (6, "d", "", "", 0),
    ]
    rows = [(doc_id, text, site, "x", "y") for doc_id, site, text, *_ in cases]
    result = remove_shared_lines(
        make_df(spark, rows, f"{SCHEMA}, all_lines string, n_lines_removed string"),
        min_sites=3,
    )
    assert_no_python_operators(result)
    assert_same_rows(
        result.collect(),
        [(doc_id, cleaned, site, "x", n) for doc_id, site, _, cleaned, n in cases],
    )


def test_threshold_is_exact_with_low_precision_sketch(spark, monkeypatch):
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", 0)
    site_counts = [3, 60, *range(180, 221), 600]
    rows = [
        (site, "\n".join(f"on {n}" for n in site_counts if site < n), str(site))
        for site in range(600)
    ]
    result = remove_shared_lines(
        make_df(spark, rows, SCHEMA), min_sites=200, sketch_bits=7
    )
    assert result.where("doc_id = 0").first().text == "\n".join(
        f"on {n}" for n in site_counts if n < 200
    )


def test_handles_empty_input(spark):
    assert remove_shared_lines(make_df(spark, [], SCHEMA)).collect() == []


def brute_force(rows, min_sites, copies_once, spare_first):
    sites_by_line = defaultdict(set)
    for _, text, site in rows:
        duplicates = [
            (doc_id, source)
            for doc_id, other_text, source in rows
            if other_text == text and source is not None
        ]
        for line in text.split("\n"):
            sites_by_line[line.strip()].add(
                min(duplicates)[1] if copies_once and duplicates else site
            )
    shared_lines = {
        line
        for line, sites in sites_by_line.items()
        if line and len(sites - {None}) >= min_sites
    }
    keep_id_by_line = {}
    for doc_id, text, _ in sorted(rows, key=lambda row: row[0]) if spare_first else ():
        if 2 * sum(
            len(line) for line in text.split("\n") if line.strip() in shared_lines
        ) > len(text):
            keep_id_by_line = {
                line.strip(): doc_id for line in text.split("\n")
            } | keep_id_by_line
    for doc_id, text, site in rows:
        retained_lines = [
            line
            for line in text.split("\n")
            if line.strip() not in shared_lines
            or keep_id_by_line.get(line.strip()) == doc_id
        ]
        yield doc_id, "\n".join(retained_lines), site, text.count("\n") + 1 - len(
            retained_lines
        )


@pytest.mark.parametrize(
    ("copies_once", "spare_first"), [(False, False), (True, False), (True, True)]
)
def test_matches_brute_force_on_random_texts(spark, copies_once, spare_first):
    rng, sites = random.Random(1), [*"abcdefg", None]
    lines = ["", " ", *(f"{pad}line {n}" for n in range(60) for pad in ("", " "))]
    texts = ["\n".join(rng.choices(lines, k=rng.randint(1, 5))) for _ in range(70)]
    rows = [(doc_id, rng.choice(texts), rng.choice(sites)) for doc_id in range(120)]
    rows += [(doc_id, text, rng.choice(sites)) for doc_id, text, _ in rows[:40]]
    docs = make_df(spark, rows, SCHEMA)
    result = remove_shared_lines(
        docs, 3, count_copies_once=copies_once, spare_first_copy=spare_first
    )
    assert_same_rows(result.collect(), brute_force(rows, 3, copies_once, spare_first))

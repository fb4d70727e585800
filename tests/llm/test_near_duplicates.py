import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from peerlens.llm.arrays import Ragged, lengths_to_offsets
from peerlens.llm.near.components import connected_components
from peerlens.llm.near.duplicates import (
    NearDuplicateConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from peerlens.llm.near.sketch import EMPTY_BIN, similarity_sketches
from tests.compare import assert_same_rows
from tests.llm.corpus import replace_random_words, make_df, generate_words, split_words


def get_shingles(text):
    words = split_words(text and text.encode().lower().decode())
    return (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def brute_force(rows, threshold):
    sets = [get_shingles(text) for _, text in rows]
    groups = [{i} for i in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        if (
            sets[a]
            and groups[a] is not groups[b]
            and len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b])
        ):
            merged = groups[a] | groups[b]
            for member in merged:
                groups[member] = merged
    min_ids = [
        min((rows[i][0] for i in group if rows[i][0] is not None), default=None)
        for group in groups
    ]
    return [
        (*row, len(shingles), min_id, row[0] == min_id)
        for row, shingles, min_id in zip(rows, sets, min_ids)
    ]


@pytest.mark.parametrize("size", [1, 6, 60, 3000])
def test_sketches_fill_all_bins_and_estimate_jaccard_similarity(size):
    rng = np.random.default_rng(size)
    n_trials = 200
    n_bins = 128
    hashes = rng.integers(0, 2**64, (n_trials, 4 * size), np.uint64)
    offsets = lengths_to_offsets(np.full(n_trials, 3 * size))
    left, right = (
        similarity_sketches(Ragged(subset.ravel(), offsets), n_bins)
        for subset in (hashes[:, size:], hashes[:, :-size])
    )
    estimates = (left == right).mean(axis=1)
    assert not (left == EMPTY_BIN).any()
    assert estimates.mean() == pytest.approx(0.5, abs=0.012)
    assert estimates.std() < 1.15 * (0.25 / n_bins) ** 0.5


def test_groups_match_brute_force_on_edge_cases(spark):
    rng = random.Random(1)
    template, passage, mutated, long_doc = (
        generate_words(rng, n) for n in (120, 60, 100, 60_000)
    )
    texts = [
        " ".join(replace_random_words(rng, template, rng.randint(1, 4)))
        for _ in range(90)
    ]
    texts += [
        " ".join(passage + generate_words(rng, rng.randint(1, 25))) for _ in range(60)
    ]
    for _ in range(25):
        mutated = replace_random_words(rng, mutated, 2)
        texts.append(" ".join(mutated))
    at_cutoff = generate_words(rng, 14)
    below_cutoff = generate_words(rng, 18)
    texts += [
        " ".join(words)
        for words in (
            at_cutoff,
            at_cutoff[:12],
            below_cutoff,
            below_cutoff[:15],
            long_doc,
            long_doc[:-9_000],
        )
    ]
    texts += [
        None,
        None,
        "",
        " \n",
        "Two words",
        "two\tWORDS",
        "two words more",
        "É",
        "é",
    ]
    rows = list(zip(rng.sample(range(-50, 1000), len(texts)), texts))
    rows += [
        rows[0],
        (rows[1][0], "an id that is used twice"),
        (None, texts[100]),
        (None, "a row without an id"),
    ]

    docs = make_df(
        spark,
        [(*row, "x", "y") for row in rows],
        "doc_id long, text string, KEPT string, row_key string",
    )
    grouped = group_near_duplicates(docs, NearDuplicateConfig(tile_shingles=15_000))
    assert grouped.columns == [
        "doc_id",
        "text",
        "row_key",
        "n_shingles",
        "component_id",
        "kept",
    ]
    assert_same_rows(
        grouped.drop("row_key").collect(), brute_force(rows, Fraction(4, 5))
    )


def test_keeps_exactly_one_row_per_group(spark):
    words = generate_words(random.Random(2), 50)
    text = " ".join(words)
    near_duplicate = " ".join(words[:-1])
    rows = [
        (5, text),
        (3, near_duplicate),
        (3, near_duplicate),
        (3, text),
        (None, text),
        (7, None),
        (8, None),
        (9, "other"),
    ]
    assert sorted(
        row.doc_id for row in drop_near_duplicates(make_df(spark, rows)).collect()
    ) == [3, 7, 8, 9]


def test_empty_table_has_no_groups(spark):
    assert group_near_duplicates(make_df(spark, [])).collect() == []


def test_components_are_independent_of_edge_partitioning(spark):
    chain = random.Random(3).sample(range(24), 24)
    edges = (
        list(zip(chain, chain[1:]))
        + [(100 + i, 150) for i in range(30)]
        + [(7, 7), (200, 201), (201, 200)]
    )
    expected = (
        [(n, 0) for n in range(1, 24)]
        + [(n, 100) for n in (*range(101, 130), 150)]
        + [(201, 200)]
    )
    for edges_per_task in (1000, 20):
        components = connected_components(
            make_df(spark, edges, "a long, b long"), edges_per_task
        )
        assert_same_rows(components.collect(), expected)


def test_band_count_is_derived_from_similarity_and_miss_rate():
    assert (
        NearDuplicateConfig(0.85).bands,
        NearDuplicateConfig(0.8).bands,
        NearDuplicateConfig(1.0).bands,
    ) == (24, 35, 1)
    assert NearDuplicateConfig(0.85).threshold == Fraction(17, 20)
    with pytest.raises(ValueError, match="narrower bands"):
        NearDuplicateConfig(0.2)

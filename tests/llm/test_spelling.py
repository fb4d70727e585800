"""Test spelling variant detection against a brute-force pairwise comparison. All words are synthetic."""

import itertools
import random
from collections import Counter, defaultdict

import pytest

from peerlens.llm.queries import spelling_report
from peerlens.llm.spelling import near_words
from peerlens.llm.spelling.near_words import find_single_edit_pairs
from peerlens.llm.spelling.signatures import PartEnum
from peerlens.llm.spelling.variants import count_words, group_spellings
from tests.compare import assert_same_rows
from tests.llm.corpus import make_df

COUNTS_SCHEMA = "word string, n long"


def are_one_edit_apart(left, right):
    shorter, longer = sorted((left, right), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(left, right)) == 1
    return len(longer) == len(shorter) + 1 and any(
        longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer))
    )


def brute_force(counts, dominance):
    neighbors = {
        word: [other for other in counts if are_one_edit_apart(word, other)]
        for word in counts
    }
    top_neighbor = {
        word: min(others, key=lambda other: (-counts[other], other))
        for word, others in neighbors.items()
        if others
    }
    forms = {
        word: form
        for word, form in top_neighbor.items()
        if counts[form] >= dominance * counts[word]
    }

    def find_root(word):
        return find_root(forms[word]) if word in forms else word

    return [
        (w, forms.get(w), find_root(w), n, len(neighbors[w]), counts.get(forms.get(w)))
        for w, n in counts.items()
    ]


def random_words(seed, count):
    rng = random.Random(seed)
    return sorted(
        {
            "".join(rng.choices("abéÿ😀", [5, 4, 2, 1, 1], k=rng.randint(1, 8)))
            for _ in range(count)
        }
    )


@pytest.mark.parametrize(
    "scheme",
    [PartEnum(), PartEnum(1, 3), PartEnum(1, 7), PartEnum(2, 3), PartEnum(3, 1)],
)
def test_signatures_match_within_letter_distance_two_and_prune_most_pairs(
    spark, scheme
):
    words = random_words(1, 500)
    signatures = defaultdict(set)
    for row in scheme.sign(
        scheme.project(make_df(spark, [[word] for word in words], "word string"))
    ).collect():
        signatures[row.word, row.is_longer].add(row.signature)
    shares_signature = []
    for left, right in itertools.combinations(sorted(words, key=len), 2):
        shares_signature.append(
            bool(signatures[left, False] & signatures[right, len(right) > len(left)])
        )
        distance = (Counter(left) - Counter(right)).total() + (
            Counter(right) - Counter(left)
        ).total()
        assert shares_signature[-1] or distance > 2 or len(right) > len(left) + 1
    assert sum(shares_signature) < len(shares_signature) / 2


@pytest.mark.parametrize(
    ("scheme", "bucket_words"),
    [(PartEnum(), 10**6), (PartEnum(), 64), (PartEnum(2, 2), 1)],
)
def test_forms_and_roots_match_brute_force(spark, scheme, bucket_words):
    rng = random.Random(2)
    counts = {word: 3 ** rng.randint(0, 6) for word in random_words(2, 1500)}
    result = group_spellings(
        make_df(spark, counts.items(), COUNTS_SCHEMA), 3, scheme, bucket_words
    )
    assert_same_rows(result.collect(), brute_force(counts, 3))


def test_hot_anagram_bucket_is_split_without_losing_pairs(spark, monkeypatch):
    anagrams = [
        "common" + "".join(letters) for letters in itertools.permutations("abcdefg")
    ]
    expected = [(word, word[:-1] + "z") for word in anagrams[::7]] + [
        (word[1:], word) for word in anagrams[::11]
    ]
    words = {*anagrams, *itertools.chain(*expected)}
    max_bucket_sizes = []
    original_verified_pairs = near_words._verified_pairs

    def verified_pairs_spy(entries):
        max_bucket_sizes.append(
            entries.groupBy("bucket")
            .count()
            .selectExpr("nvl(max(count), 0)")
            .first()[0]
        )
        return original_verified_pairs(entries)

    monkeypatch.setattr(near_words, "HOT_BUCKET", 1000)
    monkeypatch.setattr(near_words, "_verified_pairs", verified_pairs_spy)
    actual = find_single_edit_pairs(
        make_df(spark, [[word] for word in words], "word string")
    ).collect()
    edited_words = sorted(
        words.difference(anagrams), key=lambda word: (len(word), word)
    )
    edited_pairs = [
        pair
        for pair in itertools.combinations(edited_words, 2)
        if are_one_edit_apart(*pair)
    ]
    assert_same_rows(actual, expected + edited_pairs)
    assert max(max_bucket_sizes) <= 64


def test_grouping_handles_chains_ties_and_exact_dominance_threshold(spark):
    rows = [
        ("aaaa", 1000),
        ("aaab", 60),
        ("aaab", 40),
        ("aabb", 10),
        ("abbb", 1),
        ("xy", 3),
        ("xé", 30),
        ("xz", 30),
    ]
    rows += [("qq", 3), ("qqq", 29), (None, 5), ("", 5), ("aaac", None), ("aaad", 0)]
    result = group_spellings(
        make_df(spark, [(*row, "x") for row in rows], f"{COUNTS_SCHEMA}, form string")
    )
    expected = [
        ("aaaa", None, "aaaa", 1000, 1, None),
        ("aaab", "aaaa", "aaaa", 100, 2, 1000),
    ]
    expected += [
        ("aabb", "aaab", "aaaa", 10, 2, 100),
        ("abbb", "aabb", "aaaa", 1, 1, 10),
        ("xy", "xz", "xz", 3, 2, 30),
    ]
    expected += [
        (word, None, word, n, n_neighbors, None)
        for word, n, n_neighbors in [("xé", 30, 2), ("xz", 30, 2), ("qq", 3, 1)]
    ]
    assert_same_rows(result.collect(), [*expected, ("qqq", None, "qqq", 29, 1, None)])


def test_very_long_words(spark):
    word = "".join(random.Random(3).choices("abc", k=5000))
    counts = {word: 50, word[:1234] + word[1235:]: 2, word[:-1] + "z": 2, word[::-1]: 2}
    assert_same_rows(
        group_spellings(make_df(spark, counts.items(), COUNTS_SCHEMA)).collect(),
        brute_force(counts, 10),
    )


def test_count_words_scans_full_text(spark):
    texts = [
        None,
        "",
        "Épelling ÉPELLING, épelling-shorter×x",
        "shorter×x tiny tiny",
        "filler " * 200_000 + "lastword",
    ]
    docs = make_df(
        spark,
        [(text, 1, 2) for text in [*texts, texts[-1]]],
        "`a.b` string, word int, spelled int",
    )
    assert dict(count_words(docs, text_col="a.b").collect()) == {
        "Épelling": 2,
        "shorter×x": 2,
        "lastword": 2,
    }


def test_spelling_report_on_sample_and_empty_input(spark):
    report = spelling_report(
        make_df(
            spark, [(1, "Spelling " * 20), (None, "speling, speling and spellingg")]
        )
    )
    expected = [
        ("spelling", None, "spelling", 20, 1, None),
        ("speling", "spelling", "spelling", 2, 1, 20),
    ]
    assert_same_rows(report.collect(), expected)
    assert spelling_report(make_df(spark, [])).collect() == []

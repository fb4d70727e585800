import math
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pytest

from peerlens.llm.label_model import fit_label_model
from peerlens.llm.quality import (
    MARK_SLOTS,
    RULES,
    QualityRule,
    drop_low_quality_documents,
    score_quality,
)
from peerlens.session import using_settings
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    assert_no_python_operators,
    make_df,
    get_physical_plan,
    generate_prose,
    split_words,
)

COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def brute_force(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(windows)
    n_repeat_words = len(
        {
            i + step
            for i, window in enumerate(windows)
            if counts[window] > 1
            for step in range(8)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_statistics_match_brute_force_on_edge_cases(spark):
    rng = random.Random(1)
    numbered = [f"w{n}" for n in range(51)]
    texts = [
        "".join(rng.choices(["a ", "b ", "\n", "\r\n", "\v"], [9, 9, 2, 1, 1], k=90))
        for _ in range(30)
    ]
    texts += [
        None,
        "",
        " \n\t\n \n",
        "a " * 8,
        "a " * 9,
        "x\nx\nx \n\xa0\n\xa0",
        "😀 é<#> \x1c\x85",
        generate_prose(rng, 6000),
    ]
    texts += [
        " ".join(words)
        for words in (
            numbered[:19],
            numbered[:20],
            numbered + numbered[:9],
            ["same"] * 50_000,
        )
    ]
    rows = [
        *enumerate(texts),
        (0, texts[0]),
        (0, "an id used twice"),
        (None, texts[1]),
        (None, None),
    ]
    docs = make_df(
        spark,
        [(*row, "x", "y") for row in rows],
        "doc_id long, text string, N_Words string, words string",
    )
    scored = score_quality(docs)
    assert_no_python_operators(scored)
    result = scored.select("doc_id", "words", *COUNT_COLUMNS, "kept").collect()
    assert_same_rows(
        [row[:-1] for row in result],
        [(doc_id, "y", *brute_force(text)) for doc_id, text in rows],
    )
    assert not any(row.kept and row.base_failed for row in result)


def test_rejects_low_quality_text_but_tolerates_single_failed_rule(spark):
    # Synthetic texts, deliberately corrupted for this test.
    rng = random.Random(2)
    texts_by_kind = {
        "clean": [generate_prose(rng) for _ in range(200)],
        "unpunctuated": [generate_prose(rng).replace(".", "") for _ in range(10)],
        "symbols": [
            " ".join(f"{word}$$$" for word in generate_prose(rng).split())
            for _ in range(15)
        ],
        "shouting": [
            " ".join(f"{word}!!" for word in generate_prose(rng).upper().split())
            for _ in range(15)
        ],
    }
    docs = make_df(
        spark,
        [(kind, text) for kind, texts in texts_by_kind.items() for text in texts],
        "kind string, body string",
    )
    result = score_quality(docs, text_col="body").collect()
    expected = {
        "clean": True,
        "unpunctuated": True,
        "symbols": False,
        "shouting": False,
    }
    assert {(row.kind, row.kept) for row in result} == set(expected.items())
    assert all(row.votes.count(-1) == 1 for row in result if row.kind == "unpunctuated")


def test_selected_columns_pass_through_without_shuffle(spark):
    schema = "body string, text string, `a.b` int, carried_0 int, Kept string, unwanted string"
    docs = make_df(spark, [("two words", "not the body", 1, 2, "x", "y")] * 2, schema)
    scored = score_quality(
        docs, text_col="body", keep=["carried_0", "a.b", "text", "Kept"]
    )
    assert scored.columns[:4] == ["carried_0", "a.b", "text", "n_words"]
    assert [(*row[:4], row.kept) for row in scored.collect()] == [
        (2, 1, "not the body", 2, False)
    ] * 2
    assert "Exchange" not in get_physical_plan(scored)


def test_filter_preserves_columns_and_does_not_checkpoint_text(spark):
    rng = random.Random(4)
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    good_rows = [(doc_id, generate_prose(rng), "x", "y") for doc_id in (1, 2, None)] * 2
    bad_rows = [
        (1, "too short", "x", "y"),
        (None, None, None, None),
        (3, "", "x", "y"),
    ] * 2
    existing_paths = set(checkpoint_dir.iterdir())
    filtered = drop_low_quality_documents(
        make_df(
            spark,
            good_rows + bad_rows,
            "doc_id long, text string, kept string, marks string",
        )
    )
    assert_no_python_operators(filtered)
    assert_same_rows(filtered.collect(), good_rows)
    (checkpoint,) = {
        path for path in checkpoint_dir.iterdir() if (path / "rows").exists()
    } - existing_paths
    assert [
        dtype for _, dtype in spark.read.parquet(str(checkpoint / "rows")).dtypes
    ] == ["bigint", "bigint"]


def test_expectation_maximization_recovers_accuracies_without_labels():
    rng = np.random.default_rng(3)
    accuracy_on_good = [0.99, 0.95, 0.9, 0.7, 0.5]
    accuracy_on_bad = [0.5, 0.9, 0.7, 0.8, 0.5]
    is_good = rng.random((100_000, 1)) < 0.7
    is_correct = rng.random((100_000, 5)) < np.where(
        is_good, accuracy_on_good, accuracy_on_bad
    )
    votes = np.where(is_correct == is_good, 1, -1) * (
        rng.random(is_correct.shape) < 0.8
    )
    model = fit_label_model(list(Counter(map(tuple, votes.tolist())).items()), 5)
    assert model.good_share == pytest.approx(0.7, abs=0.01)
    assert model.accuracy_on_good == pytest.approx(accuracy_on_good, abs=0.02)
    assert model.accuracy_on_bad == pytest.approx(accuracy_on_bad, abs=0.02)
    baseline_accuracy = ((votes >= 0).all(axis=1) == is_good.ravel()).mean()
    assert ((model.posterior(votes) >= 0.5) == is_good.ravel()).mean() > max(
        baseline_accuracy, 0.92
    )


def test_handles_empty_table_and_rejects_too_many_rules(spark):
    assert (
        score_quality(
            make_df(spark, []), [QualityRule("short", "n_words < 5", "n_words > 9")]
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="rules"):
        score_quality(make_df(spark, []), RULES * 2)


@pytest.mark.parametrize("slots", [MARK_SLOTS, 7])
def test_filter_matches_scores_without_shuffle_regardless_of_bitmap_saturation(
    spark, monkeypatch, slots
):
    monkeypatch.setattr("peerlens.llm.quality.MARK_SLOTS", slots)
    rng = random.Random(3)
    # The low-quality texts are synthetic.
    bad_texts = [
        None,
        "",
        "spam " * 100,
        *(
            " ".join(f"{word}###" for word in generate_prose(rng).split())
            for _ in range(5)
        ),
    ]
    rows = list(enumerate([*(generate_prose(rng) for _ in range(60)), *bad_texts]))
    docs = make_df(
        spark,
        [(*row, "x") for row in [*rows, rows[0], rows[-1]]],
        "doc_id long, text string, slot string",
    )
    with using_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result = drop_low_quality_documents(docs)
        actual = sorted(result.collect())
    assert actual == sorted(
        score_quality(docs).where("kept").select(*docs.columns).collect()
    )
    assert [row.doc_id for row in actual] == [0, *range(60)]
    assert "hashpartitioning" not in get_physical_plan(result)
    assert_no_python_operators(result)


def reference_em(vote_matrix, n_iterations=400):
    """Return each row's posterior probability of being good, using row-level EM with direct probability products."""

    def smooth_rate(successes, trials, prior):
        return min(max((successes + 20 * prior) / (trials + 20), 0.001), 0.999)

    def estimate_accuracy(rule, weights, label, prior):
        weighted_votes = [
            (votes[rule], weight)
            for votes, weight in zip(vote_matrix, weights)
            if votes[rule]
        ]
        return smooth_rate(
            sum(w for vote, w in weighted_votes if vote == label),
            sum(w for _, w in weighted_votes),
            prior,
        )

    def likelihood(votes, accuracies, label):
        return math.prod(
            p if vote == label else 1 - p for vote, p in zip(votes, accuracies) if vote
        )

    rules = range(len(vote_matrix[0]))
    p_good, acc_good, acc_bad = 0.8, [0.98 for _ in rules], [0.4 for _ in rules]
    for _ in range(n_iterations):
        joint = [
            (
                p_good * likelihood(row, acc_good, 1),
                (1 - p_good) * likelihood(row, acc_bad, -1),
            )
            for row in vote_matrix
        ]
        posterior_good = [good / (good + bad) for good, bad in joint]
        p_good, posterior_bad = smooth_rate(
            sum(posterior_good), len(posterior_good), 0.8
        ), [1 - p for p in posterior_good]
        acc_good = [estimate_accuracy(rule, posterior_good, 1, 0.98) for rule in rules]
        acc_bad = [
            max(estimate_accuracy(rule, posterior_bad, -1, 0.4), 1 - acc_good[rule])
            for rule in rules
        ]
    return posterior_good


def test_scores_match_reference_em_and_threshold_is_inclusive(spark):
    # Synthetic prose, deliberately corrupted in up to three ways.
    rng = random.Random(5)
    corruptions = [
        str.upper,
        lambda text: text.replace(" ", "# "),
        lambda text: text.replace(".", ""),
    ]
    texts = [generate_prose(rng, rng.randint(1, 5)) for _ in range(80)]
    for corrupt in corruptions:
        texts = [corrupt(text) if rng.random() < 0.2 else text for text in texts]
    docs = make_df(spark, list(enumerate(texts)))
    scored = score_quality(docs).collect()
    expected = reference_em([row.votes for row in scored])
    assert [row.quality_probability for row in scored] == pytest.approx(
        expected, abs=1e-6
    )
    assert [row.kept for row in scored] == [
        p >= 0.5 and not row.base_failed for p, row in zip(expected, scored)
    ]
    eligible = [row.quality_probability for row in scored if not row.base_failed]
    assert 0 < sum(row.kept for row in scored) < len(eligible) < len(texts)
    assert score_quality(docs, min_probability=min(eligible)).where(
        "kept"
    ).count() == len(eligible)

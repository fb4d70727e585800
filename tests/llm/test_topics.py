import random
from collections import Counter, defaultdict

import pytest

from peerlens.llm import topics
from peerlens.llm.frames import store
from peerlens.llm.topics import ClusteringConfig, with_topics
from tests.compare import assert_same_rows
from tests.llm.corpus import assert_no_python_operators, make_df, generate_words

TOPIC_SHARES = (0.6, 0.25, 0.15)


@pytest.fixture(scope="module")
def planted(spark):
    """Generate texts on three ground-truth topics in each of two languages. Two thirds of the words are noise."""
    rng, rows = random.Random(1), []
    for lang in ("en", None):
        common_words = generate_words(rng, 1000)
        subject_words = [generate_words(rng, 100) for _ in TOPIC_SHARES]
        for subject in rng.choices(range(len(subject_words)), TOPIC_SHARES, k=600):
            rows.append(
                (
                    " ".join(
                        rng.choices(common_words, k=120)
                        + rng.choices(subject_words[subject], k=60)
                    ),
                    lang,
                    subject,
                )
            )
    return make_df(spark, rows, "text string, lang string, subject int")


@pytest.fixture(scope="module")
def learned(planted):
    result = with_topics(planted)
    rows = result.collect()
    assert_no_python_operators(result)
    return rows


def test_recovers_ground_truth_topics_per_language(learned):
    subject_counts = defaultdict(Counter)
    for row in learned:
        subject_counts[row.lang, row.topic][row.subject] += 1
    dominant_subjects = {
        key: counts.most_common(1)[0] for key, counts in subject_counts.items()
    }
    assert sum(count for _, count in dominant_subjects.values()) >= 0.98 * len(learned)
    assert len(
        {(lang, subject) for (lang, _), (subject, _) in dominant_subjects.items()}
    ) == 2 * len(TOPIC_SHARES)


def test_topics_are_independent_of_row_order_and_partitioning(planted, learned):
    assert_same_rows(with_topics(planted.repartition(5, "text")).collect(), learned)


def test_largest_topic_has_id_zero_and_is_default_for_texts_without_keywords(spark):
    texts = ["tennis racket " * 20_000] * 3 + ["ballot voters", None, "", "a to be"]
    schema = "text string, lang string, TOPIC string, keywords string, slots string, `run.ends` string"
    result = with_topics(
        make_df(spark, [(text, None, *"abcd") for text in texts], schema),
        ClusteringConfig(n_slots=512),
    )
    assert result.columns == ["text", "lang", "keywords", "slots", "run.ends", "topic"]
    assert_same_rows(
        result.collect(),
        [(text, None, *"bcd", int(text == "ballot voters")) for text in texts],
    )


@pytest.mark.parametrize(
    ("n_topics", "heaviest"),
    [(1, 5), (8, 0), (8, 1), (8, 100_000), (3, 1 << 40), (70, 3)],
)
def test_nearest_centroid_matches_brute_force_and_breaks_ties_by_lowest_index(
    spark, n_topics, heaviest
):
    rng = random.Random(2)
    config = ClusteringConfig(n_topics, n_keywords=4, n_slots=12)
    weights = {
        n: [
            rng.choice([0, heaviest, rng.randint(0, heaviest)]) for _ in range(n_topics)
        ]
        for n in range(11)
    }
    centroids = make_df(spark, list(weights.items()), "slot int, weights array<long>")
    points = make_df(
        spark,
        [[rng.sample(range(12), n % 5)] for n in range(200)],
        "keywords array<int>",
    )
    for keywords, nearest in topics._assign_nearest_centroid(
        points, "keywords", centroids, config
    ).collect():
        scores = [
            sum(weights[slot][topic] for slot in keywords if slot in weights)
            for topic in range(n_topics)
        ]
        assert nearest == scores.index(max(scores))


def test_text_column_is_not_materialized_when_excluded_from_output(
    planted, learned, monkeypatch
):
    stored_columns = set()
    monkeypatch.setattr(
        topics, "store", lambda df: stored_columns.update(df.columns) or store(df)
    )
    result = with_topics(planted, keep=["subject"])
    assert "text" not in stored_columns
    assert_same_rows(result.collect(), [(row.subject, row.topic) for row in learned])


def test_empty_input_returns_no_rows(spark):
    assert (
        with_topics(
            make_df(spark, []), ClusteringConfig(n_slots=16), within=()
        ).collect()
        == []
    )


def test_clustering_config_rejects_zero_topics():
    with pytest.raises(ValueError, match="at least 1"):
        ClusteringConfig(n_topics=0)

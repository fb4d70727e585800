"""Language identification tests using synthetic languages, each with its own letter distribution."""

import math
import random
from collections import defaultdict
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from peerlens.llm import language
from peerlens.llm.language import (
    TrainingConfig,
    count_ngrams,
    fit_language_model,
    predict_language,
)
from tests.llm.corpus import make_df, generate_words

SCHEMA = "text string, lang string"
LETTERS = {"close": "aaabcdeefgh", "near": "abbbcdefggh", "far": "αβγδεζηθ"}
TRAINING = TrainingConfig(max_per_language=500, shards=3)


def make_examples(seed, count):
    rng = random.Random(seed)
    return [
        (" ".join(generate_words(rng, rng.randint(1, 6), letters)), lang)
        for lang, letters in [*LETTERS.items()] * count
    ]


@pytest.fixture(scope="module")
def labelled(spark):
    return make_df(
        spark,
        [*make_examples(1, 900), (None, "far"), ("123", "digits"), ("abc", None)],
        SCHEMA,
    )


@pytest.fixture(scope="module")
def model(labelled):
    return fit_language_model(labelled, TRAINING)


def test_classifies_held_out_texts_with_calibrated_scores(spark, model):
    result = (
        predict_language(make_df(spark, make_examples(2, 1500), SCHEMA), model)
        .toArrow()
        .to_pandas()
    )
    is_correct = result.lang == result.lang_pred
    assert model.languages == ("close", "far", "near")
    assert is_correct[result.lang == "far"].mean() > 0.99 and is_correct.mean() > 0.88
    for score_bin in (result.score < 0.8, result.score >= 0.8):
        assert result.score[score_bin].mean() == pytest.approx(
            is_correct[score_bin].mean(), abs=0.06
        )


def test_model_is_independent_of_partitioning(labelled, model):
    refit_model = fit_language_model(labelled.repartition(5), TRAINING)
    assert (
        np.array_equal(refit_model.weights, model.weights)
        and refit_model.temperature == model.temperature
    )


def test_l1_penalty_zeroes_weights(labelled, model):
    sparse_model = fit_language_model(labelled, replace(TRAINING, l1=0.5, epochs=1))
    assert (
        0 < np.count_nonzero(sparse_model.weights) < np.count_nonzero(model.weights) / 3
    )


def test_handles_edge_case_texts(spark, model):
    texts = [
        None,
        "",
        "12 + 3 😀",
        "ΑΒΓ ΔΕΖ",
        "ΑΒΓ ΔΕΖ",
        "aaa " * 50 + "αβγδ εζηθ " * 200_000,
        "漢字",
    ]
    result = predict_language(
        make_df(spark, [(text, "x") for text in texts], "text string, Score string"),
        model,
    )
    assert result.columns == ["text", "lang_pred", "score"]
    rows = result.drop("text").collect()
    assert rows[:3] == [("und", 0.0)] * 3 and rows[3] == rows[4]
    assert [row.lang_pred for row in rows[3:6]] == ["far"] * 3
    assert rows[6].lang_pred in model.languages and 1 / 3 <= rows[6].score < 0.9
    assert predict_language(make_df(spark, [], SCHEMA), model).collect() == []


@pytest.mark.parametrize(
    ("rows", "expected"), [([], ("und", 0.0)), ([("abc", "only")], ("only", 1.0))]
)
def test_trains_with_zero_or_one_language(spark, rows, expected):
    model = fit_language_model(make_df(spark, rows, SCHEMA), TrainingConfig(epochs=1))
    assert predict_language(
        make_df(spark, [("text", None)], SCHEMA), model, keep=[]
    ).collect() == [expected]


def test_ngrams_are_independent_of_other_texts_in_batch():
    single_ngrams, single_counts = count_ngrams(pa.array(["Ab, ab"]))
    batch_ngrams, batch_counts = count_ngrams(pa.array(["x", None, "ab  AB", "y"]))
    assert np.array_equal(single_ngrams[0], batch_ngrams[2])
    assert np.array_equal(
        single_counts, batch_counts[batch_ngrams.offsets[2] : batch_ngrams.offsets[3]]
    )
    assert single_counts.sum() == 8 + 7 + 6


def test_duplicates_do_not_reduce_per_language_sample_size(spark, monkeypatch):
    rows = [
        (f"{letters} {n}", lang)
        for lang, letters in LETTERS.items()
        for n in range(60 if lang == "far" else 300)
    ]
    rows += [("abc", "close"), ("αβγ", "far")] * 5000
    original_sample, samples = language._sample, []

    def record_sample(*args):
        samples.append(original_sample(*args))
        return samples[-1]

    monkeypatch.setattr(language, "_sample", record_sample)
    fitted_model = fit_language_model(
        make_df(spark, rows, SCHEMA),
        TrainingConfig(max_per_language=100, shards=1, epochs=1),
    )
    sample_sizes = {
        fitted_model.languages[i]: n
        for i, n in samples[0].groupBy("language").count().collect()
    }
    assert sample_sizes == {"close": 100, "far": 61, "near": 100}


def test_ftrl_epoch_matches_per_coordinate_reference():
    rng = random.Random(3)
    config = TrainingConfig(l1=0.3, l2=0.5)
    rows = [
        (rng.randrange(3), {slot: rng.random() for slot in rng.sample(range(40), 3)})
        for _ in range(60)
    ]
    linear_term = defaultdict(float)
    grad_sq_sum = defaultdict(float)

    def get_weight(coord):
        if abs(linear_term[coord]) <= config.l1:
            return 0.0
        denominator = (
            config.smoothing + math.sqrt(grad_sq_sum[coord])
        ) / config.learning_rate + config.l2
        return (
            math.copysign(config.l1, linear_term[coord]) - linear_term[coord]
        ) / denominator

    for label, features in rows:
        exp_logits = [
            math.exp(
                sum(
                    value * get_weight((slot, lang)) for slot, value in features.items()
                )
            )
            for lang in range(3)
        ]
        for slot, value in features.items():
            for lang in range(3):
                coord, gradient = (slot, lang), value * (
                    exp_logits[lang] / sum(exp_logits) - (lang == label)
                )
                sigma = (
                    math.sqrt(grad_sq_sum[coord] + gradient**2)
                    - math.sqrt(grad_sq_sum[coord])
                ) / config.learning_rate
                linear_term[coord] += gradient - sigma * get_weight(coord)
                grad_sq_sum[coord] += gradient**2

    shard = [
        {
            "place": position,
            "language": label,
            "slots": list(features),
            "tfidf": list(features.values()),
        }
        for position, (label, features) in enumerate(rows)
    ]
    state = np.zeros((2, 40, 3))
    deltas = language._run_ftrl_epoch(pa.Table.from_pylist(shard[::-1]), state, config)
    state.reshape(-1)[deltas["cell"].to_numpy()] = deltas["change"].to_numpy()
    expected = np.array(
        [[get_weight((slot, lang)) for lang in range(3)] for slot in range(40)]
    )
    assert (
        config.weights(*state) == pytest.approx(expected)
        and 0 < np.count_nonzero(expected) < expected.size
    )


def test_probability_ties_are_broken_alphabetically(spark, model):
    zero_weight_model = replace(model, weights=np.zeros_like(model.weights))
    prediction = predict_language(
        make_df(spark, [("αβγ", None)], SCHEMA), zero_weight_model
    ).first()
    assert (prediction.lang_pred, prediction.score) == ("close", pytest.approx(1 / 3))

import random

import numpy as np
import pytest

from peerlens.llm import raking
from peerlens.llm.mixing import MixTarget, TargetsNotMet, mix_to_targets
from peerlens.llm.raking import RakingConfig
from tests.compare import assert_same_rows
from tests.llm.corpus import assert_no_python_operators, make_df

pytestmark = pytest.mark.filterwarnings("error::peerlens.llm.mixing.TargetsNotMet")

SCHEMA = "doc_id long, text string, source string"
THREE_TARGETS = [
    MixTarget("source", exponent=0.5),
    MixTarget("lang", {"0": 0.5}, 0.5),
    MixTarget("topic", exponent=0.9),
]


@pytest.fixture(params=["in memory", "by joins"])
def either_fit(request, monkeypatch):
    """Run a test with both the in-memory and the join-based raking implementation."""
    if request.param == "by joins":
        monkeypatch.setattr(raking, "CELLS_IN_MEMORY", 0)


def test_correlated_attributes_meet_all_targets(spark):
    rng, rows = random.Random(1), []
    for doc_id in range(20_000):
        source = rng.choices(["web", "books", "news"], [6, 2, 2])[0]
        lang = rng.choices(["en", "de"], [9, 1] if source == "web" else [1, 1])[0]
        topic = rng.choices(["law", "sport"], [1, 3] if lang == "en" else [2, 1])[0]
        rows.append(
            (
                doc_id,
                "word " * rng.randint(1, 40 if source == "books" else 20),
                source,
                lang,
                topic,
            )
        )
    shares = {
        "source": {"web": 0.3, "books": 0.4, "news": 0.3},
        "lang": {"en": 0.6, "de": 0.4},
        "topic": {"law": 0.5, "sport": 0.5},
    }
    docs = make_df(spark, rows, f"{SCHEMA}, lang string, topic string")
    targets = [
        MixTarget(column, target_shares) for column, target_shares in shares.items()
    ]
    mixed = mix_to_targets(docs, targets, token_share=0.4)
    assert_no_python_operators(mixed)
    result = mixed.toArrow().to_pandas()
    weight = result.n_tokens / (0.4 * result.n_tokens.sum())
    for column, target_shares in shares.items():
        assert dict(
            (weight * result.keep_probability).groupby(result[column]).sum()
        ) == pytest.approx(target_shares)
        assert dict(
            (weight * result.sampled).groupby(result[column]).sum()
        ) == pytest.approx(target_shares, abs=0.025)
    resampled = (
        mix_to_targets(docs.repartition(3), targets, token_share=0.4)
        .where("sampled")
        .select("doc_id")
        .collect()
    )
    assert {row.doc_id for row in resampled} == set(result.doc_id[result.sampled])


def test_meets_per_source_targets_for_many_sources(spark, either_fit):
    sizes = [100 + n % 200 for n in range(1000)]
    docs = make_df(
        spark, [(n, "w " * size, f"site{n}") for n, size in enumerate(sizes)], SCHEMA
    )
    mixed = mix_to_targets(docs, [MixTarget("source", exponent=0.5)])
    scale = 0.5 * sum(sizes) / sum(size**0.5 for size in sizes)
    expected = {n: scale / size**0.5 for n, size in enumerate(sizes)}
    assert dict(mixed.select("doc_id", "keep_probability").collect()) == pytest.approx(
        expected
    )


def test_join_based_fit_matches_in_memory_fit(spark, monkeypatch):
    cells = [
        ("a", "a", 50),
        ("a", None, 40),
        (None, "a", 22),
        (None, None, 20),
        ("b", "a", 0),
    ]
    rows = [
        (n, "w " * size, source, lang) for n, (source, lang, size) in enumerate(cells)
    ]
    docs = make_df(spark, rows, f"{SCHEMA}, lang string")
    targets = [MixTarget("source", exponent=0.5), MixTarget("lang", {"a": 0.4})]
    in_memory = dict(
        mix_to_targets(docs, targets).select("doc_id", "keep_probability").collect()
    )
    monkeypatch.setattr(raking, "CELLS_IN_MEMORY", 0)
    join_based = dict(
        mix_to_targets(docs, targets).select("doc_id", "keep_probability").collect()
    )
    assert join_based == pytest.approx(in_memory, rel=1e-12)
    assert 50 * join_based[0] + 22 * join_based[2] == pytest.approx(0.4 * 66)


def reference_token_allocation(available, weights, total):
    """Use bisection to allocate tokens in proportion to the weights, capped at each class's available tokens."""
    low, high = 0.0, (available / weights).max()
    for _ in range(200):
        mid = (low + high) / 2
        low, high = (
            (mid, high)
            if np.minimum(available, mid * weights).sum() < total
            else (low, mid)
        )
    return np.minimum(available, high * weights)


def reference_probabilities(tokens, class_indices, target_tokens):
    """Compute keep probabilities that meet the token targets, fitting each class's factor in turn by bisection."""
    log_factors = [np.zeros(len(totals)) for totals in target_tokens]
    for _ in range(60):
        for current, class_index, totals in zip(
            log_factors, class_indices, target_tokens
        ):
            others = (
                sum(log[index] for log, index in zip(log_factors, class_indices))
                - current[class_index]
            )
            current[:] = 0
            for step in 20 * 0.5 ** np.arange(50):
                expected = np.bincount(
                    class_index,
                    tokens * np.exp(np.minimum(others + current[class_index], 0)),
                )
                current += np.where(expected <= totals, step, -step)
    return np.exp(
        np.minimum(sum(log[index] for log, index in zip(log_factors, class_indices)), 0)
    )


def make_long_tail_corpus(spark, languages):
    """Return a DataFrame of 3,000 sources sized by 1 / rank, plus each row's source, language, topic and token count."""
    rng = np.random.default_rng(1)
    source = np.repeat(np.arange(3000), 6)
    lang = rng.choice(3, len(source), p=languages)
    topic = rng.choice(4, len(source), p=[0.4, 0.3, 0.2, 0.1])
    tokens = np.ceil(rng.uniform(1e5, 1e6, len(source)) / (source + 1)).astype(int)
    rows = zip(
        range(len(source)),
        [""] * len(source),
        *(column.tolist() for column in (source, lang, topic, tokens)),
    )
    docs = make_df(
        spark,
        list(rows),
        "doc_id long, text string, source int, lang int, topic int, size long",
    )
    return docs, source, lang, topic, tokens


def test_language_skewed_long_tail_warns_but_fits_smaller_token_share(spark):
    docs, *_ = make_long_tail_corpus(spark, languages=[0.6, 0.3, 0.1])
    with pytest.warns(TargetsNotMet):
        mix_to_targets(docs, THREE_TARGETS, tokens_col="size")
    mix_to_targets(docs, THREE_TARGETS, token_share=0.3, tokens_col="size")


def test_long_tail_sources_match_reference_solution(spark, either_fit):
    docs, source, lang, topic, tokens = make_long_tail_corpus(
        spark, languages=[0.52, 0.27, 0.21]
    )
    mixed = mix_to_targets(
        docs, THREE_TARGETS, tokens_col="size", raking=RakingConfig(tolerance=1e-4)
    )
    actual = mixed.orderBy("doc_id").toArrow()["keep_probability"].to_numpy()

    class_indices = [source, lang, topic]
    budget = tokens.sum() / 2
    source_tokens, lang_tokens, topic_tokens = (
        np.bincount(class_index, tokens) for class_index in class_indices
    )
    target_tokens = [
        reference_token_allocation(source_tokens, source_tokens**0.5, budget),
        np.r_[
            budget / 2,
            reference_token_allocation(
                lang_tokens[1:], lang_tokens[1:] ** 0.5, budget / 2
            ),
        ],
        reference_token_allocation(topic_tokens, topic_tokens**0.9, budget),
    ]
    assert (target_tokens[0] == source_tokens).sum() > 1000
    assert actual == pytest.approx(
        reference_probabilities(tokens, class_indices, target_tokens), rel=2e-3
    )
    for class_index, totals in zip(class_indices, target_tokens):
        assert np.bincount(class_index, tokens * actual) == pytest.approx(
            totals, rel=3e-4
        )


def test_warns_on_conflicting_targets(spark, either_fit):
    docs = make_df(
        spark,
        [(1, "w " * 100, "a", "x"), (2, "w " * 100, "b", "y")],
        f"{SCHEMA}, lang string",
    )
    with pytest.warns(TargetsNotMet, match="After 3 sweeps, .* by 150%"):
        mixed = mix_to_targets(
            docs,
            [MixTarget("source"), MixTarget("lang", {"x": 0.2})],
            raking=RakingConfig(patience=2),
        )
    assert_same_rows(
        mixed.select("doc_id", "keep_probability").collect(), [(1, 0.2), (2, 0.8)]
    )


def test_fixed_share_grows_only_when_other_classes_exhaust_eligible_tokens(spark):
    rows = [
        (1, "", "big", "x", 900),
        (2, "", "small", "x", 40),
        (3, "", "small", "banned", 60),
    ]
    rows += [(4, "w", "big", "x", None), (5, "w", "big", "x", -5)]
    targets = [MixTarget("source", {"big": 0.5}), MixTarget("lang", {"banned": 0.0})]
    mixed = mix_to_targets(
        make_df(spark, rows, f"{SCHEMA}, lang string, n int"), targets, tokens_col="n"
    )
    expected = [
        (1, 900, 460 / 900),
        (2, 40, 1.0),
        (3, 60, 0.0),
        (4, 0, 460 / 900),
        (5, 0, 460 / 900),
    ]
    assert_same_rows(
        mixed.select("doc_id", "n_tokens", "keep_probability").collect(), expected
    )


def test_scarce_absent_small_and_null_classes(spark, either_fit):
    # The budget is 160 tokens. "scarce" has a target of 80 but only 10 available,
    # so the remaining 150 are split sqrt(18) : 1 : 1 among "big", "small" and null.
    rows = [
        (1, "w " * 10, "scarce"),
        *[(2, "w " * 270, "big")] * 2,
        (None, "w " * 30, "small"),
        (3, "w\n" * 30, None),
    ]
    rows += [(4, None, "big"), (5, "", "small"), (6, "w " * 30, "banned")]
    target = MixTarget(
        "source", {"scarce": 0.25, "absent": 0.5, "banned": 0.0}, exponent=0.5
    )
    docs = make_df(spark, [(*row, "x") for row in rows], f"{SCHEMA}, sampled string")
    result = mix_to_targets(docs, [target], token_share=0.25)
    scale = 150 / (18**0.5 + 2)
    p_big, p_small = 18**0.5 * scale / 540, scale / 30
    expected = [
        (1, 10, 1.0),
        *[(2, 270, p_big)] * 2,
        (None, 30, p_small),
        (3, 30, p_small),
        (4, 0, p_big),
        (5, 0, p_small),
    ]
    actual = result.select(
        "doc_id", "n_tokens", "keep_probability", "sampled"
    ).collect()
    assert_same_rows([row[:3] for row in actual], [*expected, (6, 30, 0.0)])
    assert len({row.sampled for row in actual if row.doc_id == 2}) == 1
    assert {row.doc_id: row.sampled for row in actual if row.doc_id in (1, 6)} == {
        1: True,
        6: False,
    }


def test_handles_very_long_text_and_empty_table(spark):
    mixed = mix_to_targets(
        make_df(spark, [(1, "w " * 500_000, "a")], SCHEMA),
        [MixTarget("source")],
        token_share=1.0,
    )
    assert mixed.select("n_tokens", "sampled").collect() == [(500_000, True)]
    assert (
        mix_to_targets(make_df(spark, [], SCHEMA), [MixTarget("source")]).collect()
        == []
    )


def test_rejects_shares_summing_above_one():
    with pytest.raises(ValueError, match="more than 1"):
        MixTarget("source", {"a": 0.7, "b": 0.7})

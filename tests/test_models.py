"""Tests for model training and evaluation. Quality is checked once with default settings; other tests need few trees."""

import json

import numpy as np
import pytest

from peerlens.ml import metrics, queries
from peerlens.ml.features import FEATURE_SOURCES, payment_features, temporal_split
from peerlens.ml.specs import HIGH_COST_MODEL, PAYMENT_MODEL, BoostingParams
from peerlens.plans.derived import MaterializedTotals
from tests.builders import make_df, make_peer_group, make_raw_df
from tests.compare import assert_same_rows

SMALL_BOOSTING_CONFIG = BoostingParams(trees=3)
PREDICTION_SCHEMA = "actual_label int, predicted_probability double"


def provider_year(spark, lines):
    return MaterializedTotals(
        spark, "", FEATURE_SOURCES, raw=make_raw_df(spark, lines)
    ).provider_year


def get_model_metrics(store):
    return {row.metric: row.metric_value for row in store["model_metrics"].collect()}


def test_features_do_not_leak_target():
    payment_columns = {
        "payment_per_beneficiary",
        "payment_per_service",
        "provider_total_payment",
    }
    assert not (
        payment_columns | {"provider_total_services", "services_per_beneficiary"}
    ) & set(PAYMENT_MODEL.features)
    assert not [
        name for name in HIGH_COST_MODEL.features if "payment" in name or "cost" in name
    ]


def test_temporal_split_rejects_single_year(spark):
    with pytest.raises(ValueError, match="at least two years"):
        temporal_split(
            payment_features(provider_year(spark, make_peer_group([1, 2]))),
            PAYMENT_MODEL,
        )


def test_leaky_features_inflate_r2(spark, data_dir):
    audit = {
        row.feature_set: row for row in queries.leakage_audit(spark, data_dir).collect()
    }
    assert audit["leaky"].r2 >= 0.8 and audit["leaky"].r2 > audit["clean"].r2
    assert audit["leaky"][1:4] == audit["clean"][1:4]
    assert 0.14 <= audit["leaky"].n_test / audit["leaky"].n_rows <= 0.26


@pytest.mark.parametrize(
    ("scored", "roc_auc", "pr_auc"),
    [
        ([(0, 0.1), (0, 0.4), (1, 0.35), (1, 0.8)], 0.75, 5 / 6),
        ([(0, 0.5), (0, 0.5), (0, 0.5), (1, 0.5)], 0.5, 0.25),
        ([(0, 0.2), (0, 0.9)], None, 0.0),
    ],
)
def test_ranking_metrics(spark, scored, roc_auc, pr_auc):
    metrics_df = metrics.ranking_metrics(
        make_df(spark, scored, PREDICTION_SCHEMA), by=[]
    ).select("roc_auc", "pr_auc")
    assert_same_rows(metrics_df.collect(), [(roc_auc, pr_auc)])


def test_threshold_sweep_is_exact_at_cutoff_boundaries(spark):
    scores = [
        score
        for n in range(101)
        for score in (n / 100, float(np.nextafter(n / 100, -1)))
    ]
    sweep_df = metrics.threshold_sweep(
        make_df(spark, [(1, score) for score in scores], PREDICTION_SCHEMA), by=[]
    )
    assert_same_rows(
        sweep_df.select("cutoff_percent", "n_flagged", "is_best").collect(),
        [(n, sum(score >= n / 100 for score in scores), n == 1) for n in range(1, 100)],
    )

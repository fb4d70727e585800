"""Tests for imported scores, using a synthetic warehouse where provider n's payment is proportional to n."""

import pytest

from peerlens import cli
from peerlens.ml.scores import (
    labels_from_benchmark,
    high_cost_labels,
    predictions_from_stored_scores,
)
from peerlens.ml.specs import HIGH_COST_MODEL
from peerlens.plans.stored_scores import import_scores, join_predictions_to_actuals
from peerlens.plans.warehouse import BUCKETS_SETTING, Warehouse, build_analytical
from peerlens.session import using_settings
from peerlens.sources.schemas import INPUT_SCHEMAS
from tests.builders import make_df, make_raw_df, make_raw_line
from tests.compare import assert_same_table
from tests.watch import collect_operator_row_counts

PROVIDERS = range(1, 42)
# The 2021 peer group is too small to be labeled.
LINES = [make_raw_line(n, 2022, n) for n in PROVIDERS] + [
    make_raw_line(n, 2021, n) for n in PROVIDERS[:5]
]


def rebuild_warehouse(spark, warehouse_dir, lines):
    warehouse = Warehouse(spark, str(warehouse_dir))
    build_analytical(
        warehouse, make_raw_df(spark, lines), {"provider_year", "provider_benchmark"}
    )
    return warehouse


def get_high_cost_npis(warehouse):
    high_cost_df = join_predictions_to_actuals(warehouse).where(
        f"model = '{HIGH_COST_MODEL.name}' AND actual_value = 1"
    )
    return sorted(int(row.rendering_npi) for row in high_cost_df.collect())


@pytest.fixture(scope="module")
def given(spark):
    """Score provider n as n / 80. Includes provider 50 (no service lines), duplicate rows and invalid scores."""
    rows = [(str(n), 2022, n / 80) for n in [*PROVIDERS, 50, 7, 7]]
    rows += [
        ("1", 2021, 0.3),
        ("2", 2021, None),
        ("3", 2021, float("nan")),
        ("4", 2021, float("inf")),
    ]
    return {
        name: make_df(spark, rows, INPUT_SCHEMAS[name])
        for name in ("payment_forecasts", "high_cost_scores")
    }


@pytest.fixture(scope="module")
def warehouse(spark, tmp_path_factory, given):
    scored_warehouse = rebuild_warehouse(
        spark, tmp_path_factory.mktemp("scored"), LINES
    )
    import_scores(scored_warehouse, **given)
    return scored_warehouse


def test_benchmark_labels_match_rank_based_labels(warehouse):
    assert_same_table(
        labels_from_benchmark(warehouse["provider_benchmark"]),
        high_cost_labels(warehouse["provider_year"]),
    )
    assert get_high_cost_npis(warehouse) == [37, 38, 39, 40, 41]


def test_predictions_join_to_actuals_without_shuffle(spark, warehouse, given):
    with using_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = join_predictions_to_actuals(warehouse)
        operators = [name for name, _ in collect_operator_row_counts(joined_df)]
    assert operators.count("SortMergeJoin") == 2 and "ShuffleExchange" not in operators
    assert joined_df.count() == 2 * len(PROVIDERS) + 1
    assert_same_table(
        joined_df,
        predictions_from_stored_scores(*given.values(), warehouse["provider_year"]),
    )


def test_scores_match_late_arriving_provider_after_rebuild_with_new_bucket_count(
    spark, tmp_path, given
):
    import_scores(Warehouse(spark, str(tmp_path)), **given)
    with using_settings(spark, {BUCKETS_SETTING: "3"}):
        rebuilt_warehouse = rebuild_warehouse(
            spark, tmp_path, [*LINES, make_raw_line(50, 2022, 50)]
        )
    assert get_high_cost_npis(rebuilt_warehouse) == [38, 39, 40, 41, 50]


def test_backtest_imports_scores_and_stores_metrics(spark, tmp_path, warehouse, given):
    for name, scores_df in given.items():
        scores_df.write.parquet(str(tmp_path / f"{name}.parquet"))
    assert (
        cli.main(["backtest", "--warehouse", warehouse.root, "--input", str(tmp_path)])
        == 0
    )
    metrics = dict(
        warehouse["model_metrics"].select("metric", "metric_value").collect()
    )
    # Of the five high-cost providers, only 40 and 41 score at least 0.5.
    assert [
        metrics[name] for name in ("PRECISION", "RECALL", "ROC AUC")
    ] == pytest.approx([1, 0.4, 1])


def test_backtest_without_scores_reports_missing_table(spark, tmp_path, warehouse):
    unscored_warehouse = Warehouse(spark, str(tmp_path))
    unscored_warehouse.write("provider_benchmark", warehouse["provider_benchmark"])
    with pytest.raises(KeyError, match="payment_forecasts is missing"):
        cli.main(["backtest", "--warehouse", unscored_warehouse.root])

"""Join predictions to ground truth, for both newly trained models and previously stored scores."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from peerlens.functions.expressions import is_finite
from peerlens.marts.providers import PROVIDER_YEAR
from peerlens.ml.features import HAS_PAYMENT, high_cost_label, with_high_cost_label
from peerlens.ml.metrics import (
    classification_metrics,
    ranking_metrics,
    regression_metrics,
)
from peerlens.ml.specs import DECISION_CUTOFF, HIGH_COST_MODEL, PAYMENT_MODEL, ModelSpec
from peerlens.operators.combine import union_all
from peerlens.peers.benchmark import BENEFICIARY_COST

Join = Callable[[DataFrame, DataFrame], DataFrame]


def on_provider_and_year(scores: DataFrame, truth: DataFrame) -> DataFrame:
    """Join on provider and year without assuming any partitioning. Reuses the shuffle from deduplicating the scores."""
    return scores.join(truth, list(PROVIDER_YEAR))


def deduplicate_finite_scores(scores: DataFrame, column: str) -> DataFrame:
    """Keep one finite score per provider-year. Rows with the same key are assumed to be exact duplicates."""
    return scores.where(is_finite(column)).dropDuplicates(list(PROVIDER_YEAR))


def high_cost_labels(provider_year: DataFrame) -> DataFrame:
    """Return the `actual_label` and specialty of each labelled provider-year."""
    labelled = with_high_cost_label(
        provider_year.select(*PROVIDER_YEAR, "provider_specialty", BENEFICIARY_COST)
    )
    return labelled.selectExpr(
        *PROVIDER_YEAR,
        "provider_specialty",
        f"{HIGH_COST_MODEL.target} AS actual_label",
    )


def labels_from_benchmark(benchmark: DataFrame) -> DataFrame:
    """Derive `high_cost_labels` from a provider benchmark's precomputed ranks to avoid sorting peer groups."""
    label = high_cost_label(f"percentile_rank_{BENEFICIARY_COST}")
    reliable = benchmark.where("benchmark_reliable")
    return reliable.selectExpr(
        *PROVIDER_YEAR, "provider_specialty", f"{label} AS actual_label"
    )


def join_forecasts_to_actuals(
    forecasts: DataFrame, provider_year: DataFrame, join_fn: Join = on_provider_and_year
) -> DataFrame:
    """Join stored payment forecasts to actual payments."""
    actuals = provider_year.where(HAS_PAYMENT).selectExpr(
        *PROVIDER_YEAR, f"{PAYMENT_MODEL.target} AS actual_payment"
    )
    return join_fn(deduplicate_finite_scores(forecasts, "predicted_payment"), actuals)


def join_scores_to_labels(
    scores: DataFrame, labels: DataFrame, join_fn: Join = on_provider_and_year
) -> DataFrame:
    """Join stored high-cost scores to their `high_cost_labels` and add `predicted_label`."""
    joined = join_fn(deduplicate_finite_scores(scores, "predicted_probability"), labels)
    return joined.selectExpr(
        "*", f"int(predicted_probability >= {DECISION_CUTOFF}) AS predicted_label"
    )


def union_predictions(
    payment_predictions: DataFrame, class_predictions: DataFrame
) -> DataFrame:
    """Union both models' predictions into the common format published in the star schema."""
    return union_all(
        [
            payment_predictions.selectExpr(
                *PROVIDER_YEAR,
                f"'{PAYMENT_MODEL.name}' AS model",
                "actual_payment AS actual_value",
                "predicted_payment AS predicted_value",
            ),
            class_predictions.selectExpr(
                *PROVIDER_YEAR,
                f"'{HIGH_COST_MODEL.name}' AS model",
                "double(actual_label) AS actual_value",
                "double(predicted_label) AS predicted_value",
                "predicted_probability",
            ),
        ]
    )


def predictions_from_stored_scores(
    forecasts: DataFrame, scores: DataFrame, provider_year: DataFrame
) -> DataFrame:
    """Build the `union_predictions` output from previously stored scores, without training a model."""
    return union_predictions(
        join_forecasts_to_actuals(forecasts, provider_year),
        join_scores_to_labels(scores, high_cost_labels(provider_year)),
    )


def latest_model_metrics(predictions: DataFrame) -> DataFrame:
    """Compute each model's latest-year metrics from stored `union_predictions` output. Always returns eight rows."""
    payment_predictions = predictions.where(f"model = '{PAYMENT_MODEL.name}'")
    class_predictions = predictions.where(
        f"model = '{HIGH_COST_MODEL.name}'"
    ).withColumnRenamed("actual_value", "actual_label")
    payment_metrics = regression_metrics(
        payment_predictions, actual="actual_value", predicted="predicted_value"
    )
    cutoff_metric_columns = {
        "PRECISION": "precision_score",
        "RECALL": "recall_score",
        "F1": "f1_score",
    }
    return union_all(
        [
            _latest_year_metrics(
                payment_metrics,
                PAYMENT_MODEL,
                {"MAE": "mae", "RMSE": "rmse", "R2": "r2"},
            ),
            _latest_year_metrics(
                classification_metrics(class_predictions),
                HIGH_COST_MODEL,
                cutoff_metric_columns,
            ),
            _latest_year_metrics(
                ranking_metrics(class_predictions),
                HIGH_COST_MODEL,
                {"ROC AUC": "roc_auc", "PR AUC": "pr_auc"},
            ),
        ]
    )


def _latest_year_metrics(
    yearly_metrics: DataFrame, spec: ModelSpec, metric_columns: dict[str, str]
) -> DataFrame:
    latest = yearly_metrics.selectExpr(
        *(
            f"max_by({column}, source_year) AS {column}"
            for column in metric_columns.values()
        )
    )
    stack_args = ", ".join(
        f"'{metric}', {column}" for metric, column in metric_columns.items()
    )
    return latest.selectExpr(
        f"'{spec.title}' AS model",
        f"stack({len(metric_columns)}, {stack_args}) AS (metric, metric_value)",
    )

"""Feature, training and evaluation queries over a directory of input tables. Models are saved to scratch storage."""

from pyspark.sql import DataFrame, SparkSession

from peerlens.marts.providers import PROVIDER_YEAR
from peerlens.ml import features, leakage, metrics, scores
from peerlens.ml.explanations import explain_scores
from peerlens.ml.specs import (
    DECISION_CUTOFF,
    DEFAULT_BOOSTING_PARAMS,
    HIGH_COST_MODEL,
    PAYMENT_MODEL,
    BoostingParams,
)
from peerlens.plans.derived import REPORT_YEAR, LazyTables, MaterializedTotals
from peerlens.plans.warehouse import create_scratch_warehouse

CATEGORY_CODES = {
    "specialty_index": "provider_specialty",
    "state_index": "provider_state",
    "entity_type_index": "provider_entity_type",
}


def payment_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payment model's features and target."""
    return features.payment_features(_feature_source(spark, data_dir))


def high_cost_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the high-cost model's features and label."""
    return features.high_cost_features(_feature_source(spark, data_dir))


def encode_categoricals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode specialty, state and entity type as stable indices for the payment model's rows."""
    df = MaterializedTotals(
        spark, data_dir, ["provider_entity_type"]
    ).provider_year.where(features.HAS_PAYMENT)
    return features.encode_categoricals(df, CATEGORY_CODES).select(
        *PROVIDER_YEAR, *CATEGORY_CODES
    )


def leakage_audit(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Measure how much target leakage inflates the payment model's score."""
    return leakage.leakage_audit(
        LazyTables(spark, data_dir, ["provider_ruca_code"]).provider_year, year
    )


def fact_model_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both models' stored scores joined to the actual values."""
    return MaterializedTotals(spark, data_dir).fact_model_predictions


def dim_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the eight summary evaluation metrics for the stored scores."""
    return MaterializedTotals(spark, data_dir).dim_model_metrics


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute regression metrics for the stored payment forecasts, per year. Errors are in dollars."""
    tables = LazyTables(spark, data_dir, attributes=[])
    return metrics.regression_metrics(
        scores.join_forecasts_to_actuals(
            tables.input("payment_forecasts"), tables.provider_year
        )
    )


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion counts, precision, recall and F1 for the stored high-cost scores, per year."""
    return metrics.classification_metrics(_labelled_scores(spark, data_dir))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full ROC curve for the stored high-cost scores, per year."""
    return metrics.roc_curve(_labelled_scores(spark, data_dir))


def ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact ROC AUC and average precision for the stored high-cost scores, per year."""
    return metrics.ranking_metrics(_labelled_scores(spark, data_dir))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall across cutoffs for the stored high-cost scores, per year."""
    return metrics.threshold_sweep(_labelled_scores(spark, data_dir))


def _feature_source(spark: SparkSession, data_dir: str) -> DataFrame:
    return MaterializedTotals(spark, data_dir, features.FEATURE_SOURCES).provider_year


def _labelled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = MaterializedTotals(spark, data_dir)
    return scores.join_scores_to_labels(
        tables.input("high_cost_scores"), scores.high_cost_labels(tables.provider_year)
    )

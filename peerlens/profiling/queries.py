"""Data profiling queries that run on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from peerlens.ml.features import FEATURE_SOURCES, payment_features, with_high_cost_label
from peerlens.ml.specs import HIGH_COST_MODEL, PAYMENT_MODEL
from peerlens.operators.summaries import correlations, describe
from peerlens.plans.derived import (
    REPORT_YEAR,
    BenchmarkedTables,
    LazyTables,
    MaterializedTotals,
)
from peerlens.profiling import profiles
from peerlens.sources.scratch import materialize


def layer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw and cleaned row counts, distinct providers and total payment per year."""
    tables = LazyTables(spark, data_dir)
    return profiles.layer_counts(tables.raw, tables.service_lines)


def missingness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cleaned service lines with a missing specialty, state, beneficiary count or payment."""
    return profiles.missingness(LazyTables(spark, data_dir).service_lines)


def suppression_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the yearly percentage of service lines below the publisher's suppression threshold."""
    return profiles.suppression_rate(LazyTables(spark, data_dir).service_lines)


def top_groups(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Return the top specialties and states for a year."""
    return profiles.top_groups(LazyTables(spark, data_dir).provider_year, year)


def payment_log_histogram(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Return a log-scale histogram of total payment per provider for a year."""
    return profiles.payment_histogram(
        LazyTables(spark, data_dir, attributes=[]).provider_year, year
    )


def benchmark_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return histograms of peer percentile rank and robust z-score."""
    return profiles.benchmark_histograms(
        BenchmarkedTables(spark, data_dir).provider_benchmark
    )


def peer_box_stats(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Return box plot statistics of payment per beneficiary for a year's ten largest specialties."""
    return profiles.peer_box_stats(LazyTables(spark, data_dir).provider_year, year)


def benchmark_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count provider-years by whether their peer group is large enough for a reliable benchmark."""
    return profiles.benchmark_coverage(LazyTables(spark, data_dir).provider_year)


def method_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count provider-years flagged by one, two or all three outlier rules."""
    return profiles.method_agreement(
        BenchmarkedTables(spark, data_dir).provider_outliers
    )


def label_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the yearly class distribution of the high-cost label, to check for label drift."""
    labelled = with_high_cost_label(MaterializedTotals(spark, data_dir).provider_year)
    return profiles.label_balance(labelled, HIGH_COST_MODEL.target)


def describe_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics for every column of the payment model's feature table."""
    features = materialize(
        payment_features(
            MaterializedTotals(spark, data_dir, FEATURE_SOURCES).provider_year
        )
    )
    categorical = [
        name for name, dtype in features.dtypes if dtype in ("string", "boolean")
    ]
    return describe(
        features,
        categorical,
        [name for name in features.columns if name not in categorical],
    )


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the correlation matrix of the payment model's numeric features."""
    features = payment_features(
        MaterializedTotals(spark, data_dir, FEATURE_SOURCES).provider_year
    )
    return correlations(features, PAYMENT_MODEL.numeric)

"""Queries that run a stream over all available data in an input directory and return its output table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from peerlens.ingest.loader import raw_table
from peerlens.ml.scores import high_cost_labels
from peerlens.plans.derived import MaterializedTotals
from peerlens.sources.inputs import read_input, stream_input
from peerlens.sources.scratch import materialize, create_scratch_dir
from peerlens.streaming import layers, providers, scores


def stream_raw_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest deliveries as they arrive, keeping the latest valid version of each file."""
    raw = raw_table(spark, create_scratch_dir(spark))
    read_lines = partial(read_input, spark, data_dir, "delivery_lines")
    layers.start_load_stream(
        stream_input(spark, data_dir, "deliveries"), read_lines, raw
    ).awaitTermination()
    return raw.read().drop("ingested_at")


def stream_service_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean raw lines as they are loaded, appending each exactly once."""
    raw = stream_input(spark, data_dir, "raw_service_lines")
    path = create_scratch_dir(spark)
    layers.start_cleaning_stream(raw, path).awaitTermination()
    return layers.read_cleaned(spark, path)


def stream_provider_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each provider's yearly totals and unit costs as lines arrive."""
    totals = providers.totals_table(spark, create_scratch_dir(spark))
    providers.total_continuously(
        stream_input(spark, data_dir, "raw_service_lines"), totals
    ).awaitTermination()
    return totals.read().drop("provider_bucket")


def stream_provider_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the high-cost provider outliers as lines arrive and peer groups change."""
    outliers = providers.outliers_table(spark, create_scratch_dir(spark))
    providers.flag_continuously(
        stream_input(spark, data_dir, "raw_service_lines"), outliers
    ).awaitTermination()
    return outliers.read()


def stream_score_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the high-cost model's evaluation metrics per specialty and year as scores arrive."""
    metrics_table = scores.open_metrics_table(spark, create_scratch_dir(spark))
    labels = materialize(
        high_cost_labels(MaterializedTotals(spark, data_dir).provider_year)
    )
    scores.start_monitoring_stream(
        stream_input(spark, data_dir, "high_cost_scores"), labels, metrics_table
    ).awaitTermination()
    return metrics_table.read()

"""Streaming query that monitors the high-cost model's performance as scores arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from peerlens.ml.metrics import confusion_counts, with_classification_metrics
from peerlens.ml.scores import join_scores_to_labels
from peerlens.peers.benchmark import PEER_GROUP
from peerlens.sources.committed_table import CommittedTable
from peerlens.streaming.runner import start_foreach_batch


def open_metrics_table(spark: SparkSession, path: str) -> CommittedTable:
    """Open the model evaluation metrics table, which has one row per specialty and year."""
    return CommittedTable(spark, path)


def start_monitoring_stream(
    scores: DataFrame,
    labels: DataFrame,
    metrics_table: CommittedTable,
    every: str | None = None,
) -> StreamingQuery:
    """Start a stream that writes confusion counts, precision and recall per specialty and year to `metrics_table`.

    `labels` is the materialized output of `high_cost_labels`. Provider-years already counted are tracked in streaming
    state with no watermark, so scores are deduplicated no matter how late a duplicate arrives.
    """
    metrics_df = with_classification_metrics(
        confusion_counts(join_scores_to_labels(scores, labels), PEER_GROUP)
    ).drop("f1_score")
    return start_foreach_batch(
        metrics_df, metrics_table.overwrite, metrics_table.path, every, "complete"
    )

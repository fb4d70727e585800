"""Streaming queries that populate the raw and cleaned tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from peerlens.ingest.deliveries import Deliveries
from peerlens.ingest.loader import create_if_absent, load
from peerlens.marts.lines import cleaned_schema, service_lines
from peerlens.session import WIDE_ROW_SETTINGS, using_settings
from peerlens.sources.committed_table import CommittedTable
from peerlens.streaming.runner import start, start_foreach_batch


def start_load_stream(
    files_df: DataFrame,
    read_lines: Callable[[], DataFrame],
    raw_table: CommittedTable,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Load a stream of deliveries, keeping each file's latest valid version regardless of arrival order.

    `read_lines` is called for every micro-batch to pick up newly arrived lines. Replaying a batch is idempotent because
    its deliveries are already in the table.
    """

    def load_batch(batch_df: DataFrame) -> None:
        load(raw_table, Deliveries(batch_df, read_lines()), only_newer=True)

    create_if_absent(raw_table)
    return start_foreach_batch(files_df, load_batch, raw_table.path, trigger_interval)


def start_cleaning_stream(
    raw_df: DataFrame, path: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Clean raw lines and append them to the table at `path`. The file sink's log ensures exactly-once writes."""
    writer = (
        service_lines(raw_df)
        .writeStream.format("parquet")
        .partitionBy("source_year")
        .option("path", path)
    )
    with using_settings(raw_df.sparkSession, WIDE_ROW_SETTINGS):
        return start(writer, path, trigger_interval)


def read_cleaned(spark: SparkSession, path: str) -> DataFrame:
    """Read the cleaned lines committed by `start_cleaning_stream`."""
    schema = cleaned_schema(spark)
    return spark.read.schema(schema).parquet(path).selectExpr(*schema.names)

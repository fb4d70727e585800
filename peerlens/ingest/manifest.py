"""File manifest that tracks the latest delivery for each file name, whether or not it loaded successfully."""

from pyspark.sql import DataFrame, SparkSession

from peerlens.ingest.deliveries import (
    SOURCE_FILE,
    Deliveries,
    later_than,
    newest_per_file,
)
from peerlens.sources.committed_table import CommittedTable
from peerlens.sources.scratch import materialize


def manifest_table(spark: SparkSession, path: str) -> CommittedTable:
    """Open the manifest table at `path`, which has one row per `source_file`."""
    return CommittedTable(spark, path)


def manifest_entries(
    deliveries: Deliveries, existing_df: DataFrame | None = None
) -> DataFrame:
    """Return each file's latest delivery with its size, checksum and row count, if newer than any entry for it in `existing_df`."""
    latest_df = newest_per_file(deliveries.files.selectExpr("*", SOURCE_FILE))
    latest_df = materialize(
        latest_df if existing_df is None else later_than(latest_df, existing_df)
    )
    return deliveries.with_fingerprints(latest_df).selectExpr(
        "source_file",
        "delivery_id",
        "source_year",
        "file_path",
        "landed_at",
        "resumed",
        "file_size_bytes",
        "sha256",
        "row_count",
    )


def record(manifest: CommittedTable, deliveries: Deliveries) -> None:
    """Upsert entries for the delivered files, leaving other entries unchanged. Recorded deliveries are not rehashed."""
    manifest.upsert(
        manifest_entries(deliveries, manifest.read() if manifest.exists() else None),
        ["source_file"],
    )

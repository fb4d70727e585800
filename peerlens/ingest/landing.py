"""Ingest CSV files from storage. Files that are already loaded are only checksummed."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from peerlens.ingest.csv_files import CsvFile, read_csv_files
from peerlens.ingest.deliveries import ACCEPTED
from peerlens.ingest.loader import load
from peerlens.ingest.manifest import record
from peerlens.sources.committed_table import CommittedTable
from peerlens.sources.scratch import materialize


def ingest_files(
    raw: CommittedTable,
    manifest: CommittedTable,
    files: Sequence[CsvFile],
    force: bool = False,
    quoted_line_breaks: bool = False,
) -> DataFrame:
    """Fingerprint the files, record them in the manifest, and load them in the given order.

    Returns the load report with each file's size, checksum, row count and `outcome`: 'rejected'; 'unchanged' if
    its checksum and year match the last load of that file name and `force` is not set; otherwise 'loaded'. The number
    of Spark jobs does not depend on the number of files. See `read_csv_files` for `quoted_line_breaks`.
    """
    csv_deliveries = read_csv_files(raw.spark, files, quoted_line_breaks)
    deliveries = replace(
        csv_deliveries,
        files=materialize(csv_deliveries.with_fingerprints(csv_deliveries.files)),
    )
    record(manifest, deliveries)
    fingerprints = deliveries.files.select(
        "delivery_id", "file_size_bytes", "sha256", "row_count"
    )
    outcome_expr = f"CASE WHEN NOT {ACCEPTED} THEN 'rejected' WHEN unchanged THEN 'unchanged' ELSE 'loaded' END AS outcome"
    report = load(raw, deliveries, force=force)
    return report.join(fingerprints, "delivery_id").selectExpr(
        "* EXCEPT (unchanged)", outcome_expr
    )

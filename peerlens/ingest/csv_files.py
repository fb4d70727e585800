"""Read CSV files from a file system as deliveries, so they share the same validation and loader.

All files are read in a single scan and identified by path, so the number of Spark jobs does not grow with file count.
"""

from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from peerlens.functions.expressions import aliased_columns, over
from peerlens.ingest.checksums import fingerprint_files
from peerlens.ingest.deliveries import Deliveries
from peerlens.ingest.records import read_records
from peerlens.sources import filesystem
from peerlens.sources.file_scans import (
    COMPRESSED_EXTENSIONS,
    StoredFile,
    resolve_files,
    scan_small_files,
    scan_splits,
    scan_unsplit,
    find_small_files,
)
from peerlens.sources.inputs import create_local_df
from peerlens.sources.schemas import INPUT_SCHEMAS

IS_HEADER = "split = 0 AND place = 0"
# A Python worker that leaves input unread cannot be reused, and restarting it is slower than draining this many batches.
MAX_BATCHES_TO_DRAIN = 8


@dataclass(frozen=True)
class CsvFile:
    """A CSV file with a header row. The caller supplies the year because the file does not contain it.

    Loading it replaces the rows of an earlier file with the same base name. `name` overrides the file name if set.
    """

    path: str
    year: int
    vintage: str | None = None
    name: str | None = None


@dataclass(frozen=True)
class StoredDeliveries(Deliveries):
    """Deliveries backed by files in storage. `scan` reads the lines of a subset of the `stored` files."""

    stored: Mapping[int, StoredFile]
    scan: Callable[[Collection[StoredFile]], DataFrame]

    def lines_of(self, ids: Collection[int]) -> DataFrame:
        return _read_data_lines(
            self.files.sparkSession,
            {delivery_id: self.stored[delivery_id] for delivery_id in ids},
            self.scan,
        )

    def fingerprints(self, files: DataFrame) -> DataFrame:
        ids = [delivery_id for (delivery_id,) in files.select("delivery_id").collect()]
        return fingerprint_files(
            files.sparkSession,
            {delivery_id: self.stored[delivery_id] for delivery_id in ids},
        )


def csv_files_in(
    spark: SparkSession, folder: str, year: int, vintage: str | None = None
) -> list[CsvFile]:
    """List the CSV files in a folder non-recursively, including compressed files, sorted by name."""
    names = filesystem.matching(
        spark, folder, f"[!_.]*.{{csv,CSV}}{{,{','.join(COMPRESSED_EXTENSIONS)}}}"
    )
    return [CsvFile(f"{folder}/{name}", year, vintage) for name in names]


def read_csv_files(
    spark: SparkSession, files: Sequence[CsvFile], quoted_line_breaks: bool = False
) -> Deliveries:
    """Read the files as deliveries, with `landed_at` set to now and ids assigned from 1 in the given order.

    By default each line is a record and only the headers are read eagerly. With `quoted_line_breaks`, quoted fields
    may span lines; the files are then read eagerly in two passes, and their records materialized to scratch storage.
    Line numbers start at 1 after the header and need an extra pass to count lines per split. Loading does not use them.
    """
    stored_files = dict(
        enumerate(resolve_files(spark, [file.path for file in files]), 1)
    )
    if quoted_line_breaks:
        records = read_records(spark, stored_files.values())
        headers = records.where(IS_HEADER)
        scan = lambda _: records
    else:
        headers = _read_first_lines(spark, stored_files.values())
        scan = partial(scan_splits, spark)
    header_by_uri = dict(headers.select("uri", "line_text").collect())
    now = datetime.now(UTC)
    rows = []
    for delivery_id, file in enumerate(files, 1):
        name = file.path if file.name is None else file.name
        rows.append(
            (
                delivery_id,
                file.year,
                name,
                file.vintage,
                now,
                False,
                header_by_uri.get(stored_files[delivery_id].uri),
            )
        )
    files_df = create_local_df(spark, rows, INPUT_SCHEMAS["deliveries"])
    return StoredDeliveries(
        files_df,
        _with_line_numbers(_read_data_lines(spark, stored_files, scan)),
        stored_files,
        scan,
    )


def _read_first_lines(spark: SparkSession, files: Collection[StoredFile]) -> DataFrame:
    """Read the first line of each file. Tasks for large files stop early to avoid a full scan."""

    def take_first_line(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch_index, batch in enumerate(islice(batches, MAX_BATCHES_TO_DRAIN)):
            if batch_index == 0:
                yield batch[:1]

    small_files = find_small_files(spark, files)
    lines = scan_unsplit(spark, set(files) - small_files)
    return lines.mapInArrow(take_first_line, lines.schema).union(
        scan_small_files(spark, small_files).where(IS_HEADER)
    )


def _read_data_lines(
    spark: SparkSession, files: Mapping[int, StoredFile], scan: Callable
) -> DataFrame:
    ids = create_local_df(
        spark,
        [(delivery_id, file.uri) for delivery_id, file in files.items()],
        "delivery_id bigint, uri string",
    )
    return (
        ids.hint("broadcast")
        .join(scan(files.values()).where(f"NOT ({IS_HEADER})"), "uri")
        .drop("uri")
    )


def _with_line_numbers(lines: DataFrame) -> DataFrame:
    split_offsets = (
        lines.groupBy("delivery_id", "split")
        .agg(*aliased_columns(lines="count(*)", last_place="max(place)"))
        .selectExpr(
            "delivery_id",
            "split",
            f"sum(lines) {over(['delivery_id'], 'split')} - last_place AS shift",
        )
    )
    lines_with_offsets = lines.join(split_offsets, ["delivery_id", "split"])
    return lines_with_offsets.selectExpr(
        "delivery_id", "place + shift AS line_no", "line_text"
    )

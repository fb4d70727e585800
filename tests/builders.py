"""Test data builders. All providers, names and amounts are synthetic."""

import csv
import io
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from peerlens.sources.schemas import INPUT_SCHEMAS, RAW_COLUMNS, RAW_SCHEMA

BASE_TIMESTAMP = datetime(2026, 1, 1, tzinfo=UTC)
HEADER = ",".join(name.title() for name in RAW_COLUMNS)


def make_arrow_table(rows: Iterable[Mapping | Sequence], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [
            row if isinstance(row, Mapping) else dict(zip(arrow_schema.names, row))
            for row in rows
        ],
        arrow_schema,
    )


def make_df(
    spark: SparkSession, rows: Iterable[Mapping | Sequence], schema: str
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_input(data_dir: Path, table: str, rows: Iterable[Mapping | Sequence]) -> None:
    """Append the rows to an input table as a new Parquet file."""
    table_dir = data_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(rows, INPUT_SCHEMAS[table]),
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
    )


def make_raw_line(
    npi: object = "1", year: int = 2023, payment: object = 10, **overrides: object
) -> dict:
    """Build a raw line with 20 beneficiaries and 20 services, so that its cost per beneficiary equals `payment`."""
    return {
        "rndrng_npi": str(npi),
        "rndrng_prvdr_last_org_name": "Example",
        "rndrng_prvdr_ent_cd": "I",
        "rndrng_prvdr_state_abrvtn": "CA",
        "rndrng_prvdr_ruca": "1",
        "rndrng_prvdr_type": "Cardiology",
        "rndrng_prvdr_mdcr_prtcptg_ind": "Y",
        "hcpcs_cd": "99213",
        "hcpcs_desc": "Visit",
        "hcpcs_drug_ind": "N",
        "place_of_srvc": "O",
        "tot_benes": "20",
        "tot_srvcs": "20",
        "avg_sbmtd_chrg": "40",
        "avg_mdcr_alowd_amt": "16",
        "avg_mdcr_pymt_amt": None if payment is None else str(payment),
        "source_year": year,
        "source_file": f"{year}.csv",
        "source_vintage": "first",
        "ingested_at": BASE_TIMESTAMP,
        **overrides,
    }


def make_raw_df(spark: SparkSession, lines: Iterable[Mapping]) -> DataFrame:
    return make_df(spark, lines, RAW_SCHEMA)


def make_peer_group(
    costs: Iterable[object], specialty: str = "Cardiology", year: int = 2023
) -> list[dict]:
    """Build one raw line per cost, each with its own provider ID `<specialty>-<index>`."""
    return [
        make_raw_line(f"{specialty}-{i}", year, cost, rndrng_prvdr_type=specialty)
        for i, cost in enumerate(costs)
    ]


def csv_line(line: Mapping, columns: Sequence[str] = RAW_COLUMNS) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(line.get(name) for name in columns)
    return buffer.getvalue()


@dataclass(frozen=True)
class LandedFile:
    """A delivered file that arrives `hour` hours after `BASE_TIMESTAMP`, or `delivery_id` hours if `hour` is unset."""

    delivery_id: int
    path: str
    lines: Sequence[Mapping | str] = ()
    header: str | None = HEADER
    year: int = 2023
    hour: int | None = None

    def file_row(self) -> tuple:
        landed_at = BASE_TIMESTAMP + timedelta(
            hours=self.delivery_id if self.hour is None else self.hour
        )
        return (
            self.delivery_id,
            self.year,
            self.path,
            None,
            landed_at,
            False,
            self.header,
        )

    def line_rows(self) -> list[tuple]:
        csv_lines = (
            line if isinstance(line, str) else csv_line(line) for line in self.lines
        )
        return [
            (self.delivery_id, 10 * line_number, text)
            for line_number, text in enumerate(csv_lines, 1)
        ]


def write_landed_files(data_dir: Path, *landed_files: LandedFile) -> None:
    write_input(
        data_dir,
        "delivery_lines",
        [row for file in landed_files for row in file.line_rows()],
    )
    write_input(data_dir, "deliveries", [file.file_row() for file in landed_files])


@contextmanager
def unreadable(files: Iterable[Path]) -> Iterator[None]:
    """Temporarily corrupt the given Parquet files so that any job reading them fails."""
    original_contents = {file: file.read_bytes() for file in files}
    assert original_contents
    try:
        for file in original_contents:
            file.write_bytes(b"not to be read")
        yield
    finally:
        for file, content in original_contents.items():
            file.write_bytes(content)

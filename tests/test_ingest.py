"""Test file validation, loading and checksums. All files, including the malformed ones, are synthetic."""

import gzip
import hashlib
import itertools
import logging
import time

import pytest
from peerlens.ingest import manifest
from peerlens.ingest.csv_files import CsvFile
from peerlens.ingest.landing import ingest_files
from peerlens.ingest.loader import load
from peerlens.ingest.years import ingest_years
from peerlens.plans.warehouse import Warehouse
from tests.builders import HEADER, csv_line, make_raw_line


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


def loaded(warehouse, *columns):
    return sorted(
        tuple(row)
        for row in warehouse.raw.read()
        .select(*columns or ["source_file", "rndrng_npi"])
        .collect()
    )


def count_fields(line):
    """Count CSV fields with a character-level state machine. Return None if the quoting is malformed."""
    transitions = {
        "start": {",": "start", '"': "quoted", "a": "plain"},
        "plain": {",": "start", "a": "plain"},
        "quoted": {",": "quoted", '"': "closed", "a": "quoted"},
        "closed": {",": "start", '"': "quoted"},
    }
    state, n_fields = "start", 1
    for char in line:
        if (state := transitions[state].get(char)) is None:
            return None
        n_fields += state == "start"
    return None if state == "quoted" else n_fields


def test_unchanged_file_is_reloaded_only_when_forced(spark, warehouse, tmp_path):
    (tmp_path / "good").write_text(f"{HEADER}\n{csv_line(make_raw_line())}\n")
    (tmp_path / "bad").write_text(f"{HEADER}\ncut,off\n")

    def ingest(*versions, force=False):
        files = [
            CsvFile(str(tmp_path / filename), year, name="a.csv")
            for filename, year in versions
        ]
        report = ingest_files(warehouse.raw, warehouse.manifest, files, force).orderBy(
            "delivery_id"
        )
        return [row.outcome for row in report.collect()], loaded(
            warehouse, "delivery_id", "source_year", "ingested_at"
        )

    outcomes, initial_rows = ingest(("good", 2023), ("bad", 2023), ("good", 2023))
    assert outcomes == ["loaded", "rejected", "unchanged"] and [
        row[:2] for row in initial_rows
    ] == [(1, 2023)]
    assert ingest(("good", 2023)) == (["unchanged"], initial_rows)
    outcomes, reloaded_rows = ingest(("good", 2023), force=True)
    assert (
        outcomes == ["loaded"]
        and len(reloaded_rows) == 1
        and reloaded_rows > initial_rows
    )
    outcomes, reverted_rows = ingest(("good", 2024), ("good", 2023), ("bad", 2023))
    assert outcomes == ["loaded", "loaded", "rejected"] and [
        row[:2] for row in reverted_rows
    ] == [(2, 2023)]


def test_manifest_records_compressed_checksum_and_decompressed_row_count(
    spark, warehouse, tmp_path
):
    compressed = gzip.compress(
        "\n".join(
            [HEADER, *(csv_line(make_raw_line(n)) for n in range(499)), HEADER, ""]
        ).encode()
    )
    (tmp_path / "a.csv.gz").write_bytes(compressed)
    ingest_files(
        warehouse.raw, warehouse.manifest, [CsvFile(str(tmp_path / "a.csv.gz"), 2023)]
    )
    entry = (
        warehouse.manifest.read()
        .select("file_size_bytes", "sha256", "row_count")
        .first()
    )
    assert entry == (len(compressed), hashlib.sha256(compressed).hexdigest(), 500)
    assert warehouse.raw.read().count() == 500

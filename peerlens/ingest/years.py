"""Ingest data by year, looking up each year in the catalog of published releases."""

import logging
from collections.abc import Iterable
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from peerlens.functions.expressions import aliased_columns
from peerlens.ingest.csv_files import CsvFile
from peerlens.ingest.deliveries import ACCEPTED, Deliveries, check
from peerlens.ingest.loader import create_if_absent, load
from peerlens.ingest.manifest import record
from peerlens.operators.combine import union_all
from peerlens.session import WIDE_ROW_SETTINGS, run_concurrently, using_settings
from peerlens.sources.committed_table import CommittedTable
from peerlens.sources.inputs import create_literal_df
from peerlens.sources.scratch import materialize

log = logging.getLogger(__name__)

RELEASE_NAME = (
    r"regexp_replace(substring_index(csv_location, '/', -1), r'\.[^.]*\z', '')"
)


def read_catalog(spark: SparkSession, path: str) -> DataFrame:
    """Read the release catalog from Parquet, or from a CSV file with a header for catalogs edited by hand."""
    catalog = (
        spark.read.csv(path, header=True)
        if path.endswith(".csv")
        else spark.read.parquet(path)
    )
    return catalog.selectExpr("int(source_year) AS source_year", "csv_location")


def get_release_files(catalog: DataFrame, years: Iterable[int]) -> list[CsvFile]:
    """Return the catalog's files for the requested years, sorted by year. The vintage is the filename stem."""
    releases = catalog.where(catalog["source_year"].isin(*years)).selectExpr(
        "csv_location", "source_year", RELEASE_NAME
    )
    return sorted(
        (CsvFile(*row) for row in releases.collect()), key=lambda release: release.year
    )


def ingest_years(
    raw: CommittedTable,
    manifest: CommittedTable,
    deliveries: Deliveries,
    catalog: DataFrame,
    years: Iterable[int],
    manifest_only: bool = False,
) -> DataFrame:
    """Load each requested year's deliveries, record them in the manifest, and return a per-year summary.

    Years are processed oldest first; those missing from the catalog are logged and skipped. Each year is committed
    before the next starts, so an interrupted run keeps its progress. Reruns overwrite data instead of duplicating it.
    """
    years = sorted(set(years))
    if not years:
        raise ValueError("request at least one year")
    vintages = {
        release.year: release.vintage for release in get_release_files(catalog, years)
    }
    year_vintage_pairs = [(year, vintages.get(year)) for year in years]
    requested = create_literal_df(
        raw.spark, year_vintage_pairs, "source_year int, vintage string"
    )
    files = materialize(
        deliveries.files.drop("vintage").join(requested.dropna(), "source_year")
    )
    delivered_years = {
        row[0] for row in files.select("source_year").distinct().collect()
    }
    create_if_absent(raw)
    statuses = [create_literal_df(raw.spark, [], "source_year int, status string")]
    for year in years:
        if year not in vintages:
            log.warning("%d is not in the catalog; skipped", year)
        elif year in delivered_years:
            year_deliveries = replace(
                deliveries, files=files.where(f"source_year = {year}")
            )
            check_or_load = (
                partial(check, year_deliveries)
                if manifest_only
                else partial(load, raw, year_deliveries)
            )
            with using_settings(raw.spark, WIDE_ROW_SETTINGS):
                report, _ = run_concurrently(
                    raw.spark,
                    [check_or_load, partial(record, manifest, year_deliveries)],
                )
            statuses.append(report.select("source_year", "status"))
    return _summarize_years(
        requested,
        union_all(statuses),
        raw.read(),
        "recorded" if manifest_only else "loaded",
    )


def _summarize_years(
    requested: DataFrame, statuses: DataFrame, raw_df: DataFrame, success_status: str
) -> DataFrame:
    delivery_counts = statuses.groupBy("source_year").agg(
        *aliased_columns(accepted=f"count_if({ACCEPTED})", delivered="count(*)")
    )
    loaded_counts = raw_df.groupBy("source_year").agg(
        *aliased_columns(files="count(DISTINCT source_file)", rows="count(*)")
    )
    return (
        requested.join(delivery_counts, "source_year", "left")
        .join(loaded_counts, "source_year", "left")
        .selectExpr(
            "source_year",
            f"""CASE WHEN vintage IS NULL THEN 'unknown_year'
                     WHEN accepted > 0 THEN '{success_status}'
                     ELSE 'nothing_loaded' END AS status""",
            "vintage AS source_vintage",
            "coalesce(accepted, 0) AS deliveries_accepted",
            "coalesce(delivered - accepted, 0) AS deliveries_rejected",
            "if(vintage IS NULL, 0, coalesce(files, 0)) AS files_with_rows",
            "if(vintage IS NULL, 0, coalesce(rows, 0)) AS rows_loaded",
        )
    )

"""Incrementally update the stored provider-year table from the raw table."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from peerlens.functions.expressions import is_in, aliased_columns
from peerlens.ingest.loader import LoadedFile, loaded_files
from peerlens.marts.lines import service_lines
from peerlens.marts.providers import (
    PROVIDER_BUCKET,
    PROVIDER_YEAR,
    provider_totals,
    with_yearly_change,
)
from peerlens.plans.warehouse import Warehouse
from peerlens.sources.committed_table import CommittedTable
from peerlens.sources.inputs import create_local_df
from peerlens.sources.scratch import materialize


def maintained_provider_year(warehouse: Warehouse) -> CommittedTable:
    """Return the provider-year table with `source_files` lineage. Its commit notes list the processed raw folders."""
    return CommittedTable(
        warehouse.spark, warehouse.path("maintained_provider_year"), ["provider_bucket"]
    )


def update_provider_year(warehouse: Warehouse) -> DataFrame:
    """Incrementally update the provider-year table from the raw table and return it. The first run is a full build.

    Changes are detected solely from the two tables' last commits, so a failure between a load and this update loses
    no data. Only changed files are scanned for affected providers, and only the affected years are re-aggregated.
    """
    table = maintained_provider_year(warehouse)
    files = loaded_files(warehouse.raw.last_commit())
    raw = warehouse.raw.read()
    folders = {name: file.folder for name, file in files.items()}
    processed_folders = table.last_commit().notes
    if not table.exists():
        table.overwrite(
            _finalize_provider_year(_totals_with_source_files(service_lines(raw))),
            folders,
        )
    elif changed_files := {
        name: file
        for name, file in files.items()
        if file.folder != processed_folders.get(name)
    }:
        existing = table.read()
        stale_keys = materialize(
            _find_stale_provider_years(existing, raw, changed_files)
        )
        years = [
            year for (year,) in stale_keys.select("source_year").distinct().collect()
        ]
        recomputed = _totals_with_source_files(
            service_lines(raw.where(is_in("source_year", years))), only=stale_keys
        )
        # Reuse the stored totals for a provider's other years and recompute only their year-over-year changes.
        other_years = existing.join(stale_keys, "rendering_npi", "left_semi").join(
            stale_keys, list(PROVIDER_YEAR), "left_anti"
        )
        updates = _finalize_provider_year(
            recomputed.unionByName(other_years.select(*recomputed.columns))
        )
        table.replace(
            updates, stale_keys.selectExpr("rendering_npi", PROVIDER_BUCKET), folders
        )
    return table.read().drop("source_files", "provider_bucket")


def _find_stale_provider_years(
    existing: DataFrame, raw: DataFrame, changed_files: Mapping[str, LoadedFile]
) -> DataFrame:
    """Return the provider-year keys found in the previous or current version of any changed file."""
    file_names = create_local_df(
        raw.sparkSession, [[name] for name in changed_files], "source_file string"
    )
    previous_lineage = existing.selectExpr(
        *PROVIDER_YEAR, "explode(source_files) AS source_file"
    )
    pruned_raw = raw.where(
        is_in("delivery_id", [file.delivery_id for file in changed_files.values()])
    ).where(
        is_in(
            "source_year",
            {year for file in changed_files.values() for year in file.years},
        )
    )
    combined_lineage = previous_lineage.union(
        service_lines(pruned_raw).select(*previous_lineage.columns)
    )
    return (
        combined_lineage.join(file_names, "source_file", "left_semi")
        .select(*PROVIDER_YEAR)
        .distinct()
    )


def _totals_with_source_files(
    lines: DataFrame, only: DataFrame | None = None
) -> DataFrame:
    lineage = lines.select(*PROVIDER_YEAR, "source_file").distinct()
    if only is not None:
        lineage = lineage.join(only, list(PROVIDER_YEAR), "left_semi")
    source_files = lineage.groupBy(*PROVIDER_YEAR).agg(
        *aliased_columns(source_files="collect_list(source_file)")
    )
    return provider_totals(lines, only=only).join(source_files, list(PROVIDER_YEAR))


def _finalize_provider_year(totals: DataFrame) -> DataFrame:
    return with_yearly_change(totals).selectExpr("*", PROVIDER_BUCKET)

"""Data quality checks that run on a directory of input tables. Exports are written to scratch storage."""

from pyspark.sql import DataFrame, SparkSession
from peerlens.ingest.loader import preview_load
from peerlens.marts.procedures import procedure_year
from peerlens.marts.segments import UNIT_COSTS, specialty_year, state_year
from peerlens.plans.derived import BenchmarkedTables, LazyTables, MaterializedTotals
from peerlens.plans.warehouse import (
    ANALYTICAL_TABLES,
    build_analytical,
    create_scratch_warehouse,
)
from peerlens.quality import invariants, validation
from peerlens.session import run_concurrently
from peerlens.sources.scratch import create_scratch_dir
from peerlens.sources.table_store import TableStore
from peerlens.star.export import export_star


def grain_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate (provider, procedure, place of service, year) keys."""
    return invariants.grain_duplicates(LazyTables(spark, data_dir).service_lines)


def warehouse_invariants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the invariants across the warehouse layers and return the violation count for each."""
    tables = BenchmarkedTables(spark, data_dir)
    return invariants.warehouse_invariants(
        tables.raw,
        tables.service_lines,
        tables.provider_year,
        tables.provider_benchmark,
        tables.provider_outliers,
    )


def validate_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and export the star schema, then run eleven checks reconciling the exported files with the warehouse."""
    source = LazyTables(spark, data_dir)
    skipped_tables = {"provider_service_latest", "procedure_specialty_mix"}
    warehouse = create_scratch_warehouse(spark)
    export = TableStore(spark, create_scratch_dir(spark))
    build_analytical(warehouse, source.raw, set(ANALYTICAL_TABLES) - skipped_tables)
    export_star(warehouse, export, only=validation.VALIDATED_TABLES)
    checks = validation.validate_export(warehouse, source.service_lines, export)
    validation.write_report(checks, warehouse.path("validation_report.md"))
    return checks

"""Queries that compute the cleaned layer and yearly aggregates from a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from peerlens.marts import approximate, procedures, providers, segments
from peerlens.plans.derived import LazyTables, MaterializedTotals
from peerlens.plans.warehouse import build_cleaned, create_scratch_warehouse
from peerlens.sources.inputs import read_input


def service_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the cleaned table in a scratch warehouse and return it as stored."""
    return build_cleaned(
        create_scratch_warehouse(spark),
        read_input(spark, data_dir, "raw_service_lines"),
    )


def provider_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals, unit costs and year-over-year change per provider and year."""
    return providers.provider_year(LazyTables(spark, data_dir).service_lines)


def provider_service_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return line-level detail for the latest year."""
    return LazyTables(spark, data_dir).fact_provider_service_year


def specialty_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spending, volume and unit costs per specialty and year."""
    return segments.specialty_year(
        MaterializedTotals(spark, data_dir, segments.UNIT_COSTS).provider_year
    )


def state_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spending and volume per practice state and year."""
    return LazyTables(spark, data_dir, ["provider_state"]).fact_state_year


def procedure_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spending, volume, provider count, and mean and median price per procedure and year."""
    return procedures.procedure_year(LazyTables(spark, data_dir).service_lines)


def procedure_specialty_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each procedure's volume and spending by specialty for the latest year."""
    return LazyTables(spark, data_dir).fact_procedure_specialty_mix


def approx_procedure_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the provider count and median price per procedure and year."""
    return approximate.approx_procedure_year(LazyTables(spark, data_dir).service_lines)


def approx_provider_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct provider counts for every combination of year, specialty and state."""
    return approximate.approx_provider_counts(LazyTables(spark, data_dir).provider_year)

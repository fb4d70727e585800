"""Report queries that run on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from peerlens.marts.segments import UNIT_COSTS, specialty_year
from peerlens.plans.derived import BenchmarkedTables, LazyTables, MaterializedTotals
from peerlens.reports import pages, refresh, sliced
from peerlens.sources.inputs import read_input
from peerlens.sources.scratch import create_scratch_dir
from peerlens.sources.table_store import TableStore
from peerlens.star.selections import Selections, read_selections


def report_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overview page data for each saved selection."""
    return pages.overview(
        MaterializedTotals(spark, data_dir), _load_selections(spark, data_dir)
    )


def report_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the yearly payment trends of four pages for each saved selection."""
    return pages.trends(
        MaterializedTotals(spark, data_dir, ["provider_name"]),
        _load_selections(spark, data_dir),
    )


def report_provider(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each provider's totals, unit costs and peer benchmark measures across all years."""
    return pages.provider_table(BenchmarkedTables(spark, data_dir, ["provider_name"]))


def report_provider_procedure_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each provider's top ten procedures by payment in the latest year."""
    return pages.provider_procedure_mix(LazyTables(spark, data_dir, ["provider_name"]))


def report_provider_scatter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data points for the provider and outlier scatter plots."""
    return pages.provider_scatter(BenchmarkedTables(spark, data_dir))


def report_specialty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all specialty measures across all years, ranked by payments."""
    provider_year = MaterializedTotals(spark, data_dir, UNIT_COSTS).provider_year
    return pages.specialty_table({"fact_specialty_year": specialty_year(provider_year)})


def report_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all state measures across all years, ranked by payments."""
    return pages.geography_table(LazyTables(spark, data_dir, ["provider_state"]))


def report_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all flagged provider-years with provider names and peer benchmark measures."""
    return pages.outlier_list(BenchmarkedTables(spark, data_dir, ["provider_name"]))


def report_procedure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all procedure measures across all years, ranked by payments."""
    return pages.procedure_table(LazyTables(spark, data_dir))


def report_procedure_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each procedure's latest-year payments by provider state."""
    return pages.procedure_geography(LazyTables(spark, data_dir, ["provider_state"]))


def report_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and predicted values for both models, with provider names."""
    return pages.model_table(MaterializedTotals(spark, data_dir, ["provider_name"]))


def report_provider_sliced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the provider table filtered by each saved selection's provider names."""
    return sliced.provider_table(
        BenchmarkedTables(spark, data_dir, ["provider_name"]),
        _load_selections(spark, data_dir),
    )


def report_outliers_sliced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outlier review list filtered by each saved selection's specialties."""
    return sliced.outlier_list(
        BenchmarkedTables(spark, data_dir, ["provider_name"]),
        _load_selections(spark, data_dir),
    )


def report_rankings_sliced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranked specialties, states and procedures that match each saved selection."""
    star = MaterializedTotals(spark, data_dir, UNIT_COSTS)
    star.fact_specialty_year = specialty_year(star.provider_year)
    return sliced.rankings(star, _load_selections(spark, data_dir))


def report_procedure_specialty_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return latest-year payments by specialty for each saved selection's procedures."""
    return sliced.procedure_specialties(
        LazyTables(spark, data_dir), _load_selections(spark, data_dir)
    )


def report_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the KPI cards of five pages for each saved selection."""
    return sliced.cards(
        BenchmarkedTables(spark, data_dir, ["provider_name"]),
        _load_selections(spark, data_dir),
    )


def _load_selections(spark: SparkSession, data_dir: str) -> Selections:
    return read_selections(read_input(spark, data_dir, "slicer_selections"))

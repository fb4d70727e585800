"""Star schema tables and measures, computed from a directory of input tables."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession

from peerlens.marts.providers import ATTRIBUTES, RATIOS, TOTALS
from peerlens.operators.panel import with_calendar_growth
from peerlens.plans.derived import BenchmarkedTables, LazyTables, MaterializedTotals
from peerlens.sources.inputs import read_input
from peerlens.sources.scratch import create_scratch_dir
from peerlens.sources.table_store import TableStore
from peerlens.star import tables
from peerlens.star.drill_through import drill_through
from peerlens.star.evaluation import evaluate, evaluate_grains, evaluate_selections
from peerlens.star.growth import growth_by_selection
from peerlens.star.measures import GROWTH_MEASURES, MEASURES
from peerlens.star.selections import Filters, get_selected_values, read_selections

YEARLY_CHANGES = (
    "yoy_payment_change",
    "yoy_payment_pct_change",
    "yoy_services_change",
    "yoy_services_pct_change",
)
SPECIALTY_AND_YEAR = ("provider_specialty", "source_year")
GEOGRAPHY = ("census_region", "census_division", "state_name")
GEOGRAPHY_LEVELS = {
    level: GEOGRAPHY[:depth]
    for depth, level in enumerate(["all", "region", "division", "state"])
}


def dim_provider(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each provider's latest non-null attributes and first and last observed years."""
    return LazyTables(spark, data_dir, ATTRIBUTES).dim_provider


def dim_hcpcs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest description and drug flag for each procedure code."""
    return LazyTables(spark, data_dir).dim_hcpcs


def dim_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the states that have providers, with their region and division."""
    star = LazyTables(spark, data_dir, ["provider_state"])
    return tables.dim_geography(star.provider_year, star.input("state_regions"))


def small_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the members of the year, specialty and place-of-service slicers."""
    star = LazyTables(spark, data_dir, ["provider_specialty"])
    return tables.slicer_members(star.provider_year, star.fact_provider_service_year)


def fact_provider_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per provider-year with its totals, peer benchmark and outlier flag."""
    columns = ["distinct_hcpcs_codes", *TOTALS, *RATIOS, *YEARLY_CHANGES]
    return BenchmarkedTables(spark, data_dir, columns).fact_provider_year


def geography_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute core measures at the national, region, division and state levels."""
    measures = [
        "total_payments",
        "total_services",
        "total_beneficiary_lines",
        "provider_count",
        "payment_per_provider",
        "payment_per_beneficiary",
    ]
    result_df = evaluate_grains(LazyTables(spark, data_dir), measures, GEOGRAPHY_LEVELS)
    return result_df.withColumnRenamed("grain", "geo_level")


def geography_growth_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute totals and growth per saved selection at each geographic level, by year and across all years."""
    star = MaterializedTotals(spark, data_dir, ["provider_name"])
    yearly_grains = {
        f"{level} by year": [*grouping, "source_year"]
        for level, grouping in GEOGRAPHY_LEVELS.items()
    }
    measures = [
        "current_year",
        "total_payments",
        "total_services",
        "provider_count",
        *GROWTH_MEASURES,
    ]
    selections = read_selections(star.input("slicer_selections"))
    result_df = evaluate_grains(
        star, measures, GEOGRAPHY_LEVELS | yearly_grains, selections=selections
    )
    return result_df.selectExpr(
        "selection_id",
        "split_part(grain, ' ', 1) AS geo_level",
        "* EXCEPT (selection_id, grain)",
    )


def provider_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact distinct counts of all, benchmarkable and high-cost providers over a year/specialty/state cube."""
    slicers = {
        "year": "source_year",
        "specialty": "provider_specialty",
        "state": "provider_state",
    }
    slicer_subsets = (
        subset
        for size in range(len(slicers) + 1)
        for subset in combinations(slicers, size)
    )
    grains = {
        "_".join(subset) or "all": [slicers[name] for name in subset]
        for subset in slicer_subsets
    }
    measures = [
        "provider_years",
        "provider_count",
        "benchmarkable_provider_count",
        "high_cost_provider_count",
    ]
    return evaluate_grains(BenchmarkedTables(spark, data_dir), measures, grains)


def measures_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute core totals and cost ratios by year and specialty, with subtotals and a grand total."""
    grains = {
        "year_specialty": ["source_year", "provider_specialty"],
        "year": ["source_year"],
        "specialty": ["provider_specialty"],
        "all": [],
    }
    measures = [
        "total_payments",
        "total_services",
        "total_beneficiary_lines",
        "total_submitted_charges",
        "total_allowed_amount",
        "provider_count",
        "payment_per_provider",
        "payment_per_beneficiary",
        "payment_per_service",
        "payment_to_allowed_ratio",
    ]
    return evaluate_grains(LazyTables(spark, data_dir), measures, grains)


def measures_yoy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute payment and service growth against the previous calendar year, by specialty and state."""
    series_keys = ["provider_specialty", "provider_state"]
    yearly_df = evaluate(
        LazyTables(spark, data_dir),
        list(GROWTH_MEASURES.values()),
        [*series_keys, "source_year"],
    )
    return with_calendar_growth(yearly_df, series_keys, "source_year", GROWTH_MEASURES)


def measures_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average providers' national peer benchmark metrics by state and year."""
    measures = [
        "provider_count",
        "avg_peer_median",
        "avg_percentile_rank",
        "avg_relative_cost_ratio",
        "avg_robust_z",
    ]
    return evaluate(
        BenchmarkedTables(spark, data_dir), measures, ["state_code", "source_year"]
    )


def measures_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and rate of high-cost providers by specialty, by year and overall."""
    grains = {"specialty": ["provider_specialty"], "year": ["source_year"], "all": []}
    measures = [
        "benchmarkable_provider_count",
        "high_cost_provider_count",
        "high_cost_provider_rate",
        "methodology_disclaimer",
    ]
    return evaluate_grains(BenchmarkedTables(spark, data_dir), measures, grains)


def measures_latest_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute latest-year service line measures by place of service, provider type and drug flag, with a grand total."""
    grains = {
        "detail": ["place_of_service", "provider_entity_type", "is_drug_code"],
        "total": [],
    }
    measures = ["service_line_payments", "service_line_volume", "distinct_procedures"]
    result_df = evaluate_grains(
        LazyTables(spark, data_dir, ["provider_entity_type"]), measures, grains
    )
    return result_df.selectExpr("grain = 'total' AS is_total", "* EXCEPT (grain)")


def measures_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average predicted payment, actual payment and high-cost probability by latest specialty and year."""
    measures = [
        "avg_predicted_payment",
        "avg_actual_payment",
        "avg_predicted_probability",
    ]
    result_df = evaluate(
        MaterializedTotals(spark, data_dir),
        measures,
        ["latest_specialty", "source_year"],
    )
    return result_df.withColumnRenamed("latest_specialty", "provider_specialty")


def measures_drill_across(
    spark: SparkSession, data_dir: str, by: Sequence[str] = SPECIALTY_AND_YEAR
) -> DataFrame:
    """Drill across the provider, specialty and procedure-mix fact tables, grouping by shared attributes."""
    measures = [
        "total_payments",
        "provider_count",
        "specialty_payments",
        "specialty_share",
        "mix_payments",
    ]
    return evaluate(MaterializedTotals(spark, data_dir), measures, by)


def measures_by_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute measures from six fact tables for each saved slicer selection."""
    star = BenchmarkedTables(spark, data_dir, ["provider_name"])
    measures = [
        "total_payments",
        "provider_count",
        "high_cost_provider_count",
        "specialty_payments",
        "state_payments",
        "procedure_payments",
        "service_line_payments",
        "mix_payments",
    ]
    return evaluate_selections(
        star, measures, read_selections(star.input("slicer_selections"))
    )


def measures_growth_by_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute payment and service growth for each saved selection by year, by region and overall."""
    star = MaterializedTotals(spark, data_dir, ["provider_name"])
    return growth_by_selection(star, read_selections(star.input("slicer_selections")))


def measures_specialty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute specialty fact measures by year and across all years."""
    measures = [
        "specialty_payments",
        "specialty_provider_count",
        "specialty_share",
        "specialty_payment_per_provider",
    ]
    return evaluate_grains(
        LazyTables(spark, data_dir), measures, {"year": ["source_year"], "all": []}
    )


def measures_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute state fact measures by census region and year."""
    measures = [
        "state_payments",
        "state_provider_count",
        "state_share",
        "state_payment_per_provider",
    ]
    return evaluate(
        LazyTables(spark, data_dir), measures, ["census_region", "source_year"]
    )


def measures_procedure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute procedure fact measures by drug flag and year."""
    measures = [
        "procedure_payments",
        "procedure_services",
        "procedure_provider_count",
        "procedure_payment_per_service",
    ]
    return evaluate(
        LazyTables(spark, data_dir), measures, ["is_drug_code", "source_year"]
    )


def measures_latest_growth(
    spark: SparkSession, data_dir: str, filters: Filters | None = None
) -> DataFrame:
    """Compute each census region's growth in its latest selected year, as shown on the report's growth cards."""
    return evaluate(
        LazyTables(spark, data_dir), list(GROWTH_MEASURES), ["census_region"], filters
    )


def measures_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the eight metrics on the report's model page as a single row."""
    measures = [
        name
        for name, measure in MEASURES.items()
        if measure.fact == "dim_model_metrics"
    ]
    return evaluate(MaterializedTotals(spark, data_dir), measures)

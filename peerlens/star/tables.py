"""Build the star schema's dimensions and central fact table, using natural keys."""

from pyspark.sql import DataFrame

from peerlens.functions.expressions import aliased_columns
from peerlens.marts.providers import ATTRIBUTES, PROVIDER_YEAR
from peerlens.operators.combine import union_with_label
from peerlens.operators.panel import join_panels, latest_non_null
from peerlens.peers.outliers import DEFAULT_RULES, OutlierRules, with_outlier_flags

BENCHMARK_COLUMNS = (
    "peer_group_size",
    "benchmark_reliable",
    "specialty_median_payment_per_beneficiary",
    "specialty_p90_payment_per_beneficiary",
    "percentile_rank_payment_per_beneficiary",
    "relative_cost_ratio_beneficiary",
    "robust_z_payment_per_beneficiary",
)

# Provider-year columns excluded from the fact table because they belong in `dim_provider` or are not published.
UNPUBLISHED_COLUMNS = {
    *ATTRIBUTES,
    "provider_avg_payment_per_service_line",
    "n_near_suppression_lines",
} - {
    "provider_specialty",
    "provider_state",
}


def fact_provider_year(
    provider_year: DataFrame, benchmark: DataFrame, rules: OutlierRules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per provider-year with its totals, peer benchmark (if any) and outlier flag.

    The flag is derived from the benchmark row, which avoids an extra join to the outlier table.
    """
    flagged_benchmark_df = with_outlier_flags(benchmark, rules).selectExpr(
        *PROVIDER_YEAR,
        *BENCHMARK_COLUMNS,
        "is_high_cost_outlier",
        "methods_triggered_count",
    )
    return join_panels(
        provider_year, flagged_benchmark_df, "rendering_npi", "source_year", "left"
    ).selectExpr(
        *(name for name in provider_year.columns if name not in UNPUBLISHED_COLUMNS),
        *BENCHMARK_COLUMNS,
        "coalesce(is_high_cost_outlier, false) AS is_high_cost_outlier",
        "coalesce(methods_triggered_count, 0) AS outlier_methods_triggered_count",
    )


def dim_provider(provider_year: DataFrame) -> DataFrame:
    """Return each provider's first and last year and the latest non-null value of each attribute in `provider_year`."""
    attribute_exprs = {
        name: latest_non_null(name, "source_year")
        for name in ATTRIBUTES
        if name in provider_year.columns
    }
    year_exprs = {
        "first_observed_year": "min(source_year)",
        "last_observed_year": "max(source_year)",
    }
    providers_df = provider_year.groupBy("rendering_npi").agg(
        *aliased_columns(**attribute_exprs, **year_exprs)
    )
    return providers_df.withColumnRenamed("is_participating", "is_participating_latest")


def dim_hcpcs(procedure_year: DataFrame) -> DataFrame:
    """Return the latest non-null description and drug flag for each procedure code."""
    attribute_exprs = {
        name: latest_non_null(name, "source_year")
        for name in ("hcpcs_description", "is_drug_code")
    }
    return procedure_year.groupBy("hcpcs_code").agg(*aliased_columns(**attribute_exprs))


def dim_geography(provider_year: DataFrame, state_regions: DataFrame) -> DataFrame:
    """Return the states in `state_regions` that have at least one provider, with their region and division."""
    provider_states_df = provider_year.selectExpr(
        "provider_state AS state_code"
    ).distinct()
    return state_regions.join(provider_states_df, "state_code", "left_semi")


def dim_year(provider_year: DataFrame) -> DataFrame:
    """Return the distinct loaded years, each with a string label."""
    return (
        provider_year.select("source_year")
        .distinct()
        .selectExpr("source_year", "string(source_year) AS year_label")
    )


def dim_specialty(provider_year: DataFrame) -> DataFrame:
    """Return the distinct non-null provider specialties."""
    return provider_year.select("provider_specialty").distinct().dropna()


def dim_place_of_service(service_latest: DataFrame) -> DataFrame:
    """Return the distinct non-null places of service in the latest year."""
    return service_latest.select("place_of_service").distinct().dropna()


def slicer_members(provider_year: DataFrame, service_latest: DataFrame) -> DataFrame:
    """Union the members of the year, specialty and place-of-service dimensions."""
    return union_with_label(
        "table_name",
        {
            "dim_year": dim_year(provider_year).selectExpr(
                "year_label AS member_label", "source_year"
            ),
            "dim_specialty": dim_specialty(provider_year).toDF("member_label"),
            "dim_place_of_service": dim_place_of_service(service_latest).toDF(
                "member_label"
            ),
        },
    )

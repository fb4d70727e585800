"""Datasets for the report's seven pages. Each builder takes a star schema and any slicer filters for its page.

Providers are always identified by NPI, because names are not unique.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerlens.functions.expressions import aliased_columns
from peerlens.operators.combine import melt, union_with_label
from peerlens.operators.ranking import top_per_group, with_row_number
from peerlens.peers.outliers import DISCLAIMER_COLUMN
from peerlens.star.evaluation import (
    Star,
    evaluate,
    evaluate_grains,
    evaluate_selections,
    fact_rows,
    with_dimension,
)
from peerlens.star.selections import Filters, Selections, restrict_selections

TOP_SEGMENTS = 15
TOP_PROCEDURES = 10

OVERVIEW_CARDS = (
    "total_payments",
    "provider_count",
    "total_services",
    "total_beneficiary_lines",
    "payment_per_provider",
    "payment_per_service",
)

# The single slicer column for each page.
SLICERS = {
    "provider": "provider_name",
    "specialty": "provider_specialty",
    "geography": "census_region",
    "outliers": "provider_specialty",
    "procedure": "hcpcs_code",
}

# The payment measure in each page's yearly trend.
TRENDS = {
    "provider": "total_payments",
    "specialty": "specialty_payments",
    "geography": "state_payments",
    "procedure": "procedure_payments",
}

# Maps each ranked table to its (grouping columns, {output column: measure}).
RANKED_TABLES = {
    "specialty": (
        ["provider_specialty"],
        {
            "total_payments": "specialty_payments",
            "total_services": "specialty_services",
            "total_beneficiary_lines": "specialty_beneficiary_lines",
            "provider_count": "specialty_provider_count",
            "payment_per_provider": "specialty_payment_per_provider",
            "share_of_national_spend": "specialty_share",
            "latest_median_payment_per_service": "specialty_latest_median_price",
        },
    ),
    "geography": (
        ["state_code", "state_name", "census_region"],
        {
            "total_payments": "state_payments",
            "provider_count": "state_provider_count",
            "payment_per_provider": "state_payment_per_provider",
            "payment_per_beneficiary": "state_payment_per_beneficiary",
            "share_of_national_spend": "state_share",
        },
    ),
    "procedure": (
        ["hcpcs_code", "hcpcs_description"],
        {
            "total_payments": "procedure_payments",
            "total_services": "procedure_services",
            "provider_count": "procedure_provider_count",
            "payment_per_service": "procedure_payment_per_service",
        },
    ),
}


def overview(star: Star, selections: Selections, top: int = TOP_SEGMENTS) -> DataFrame:
    """Return six KPIs and payments by year, top specialty and state for each selection."""
    selections = restrict_selections(
        selections, "source_year", "provider_specialty", "state_code"
    )

    def build_panel(measure: str, attribute: str) -> DataFrame:
        aggregated = evaluate_selections(star, [measure], selections, [attribute])
        return aggregated.selectExpr(
            "selection_id", f"string({attribute}) AS item", f"{measure} AS figure"
        )

    totals = evaluate_selections(star, OVERVIEW_CARDS, selections)
    cards = melt(totals, ["selection_id"], OVERVIEW_CARDS, "item", "double")
    specialties = build_panel("specialty_payments", "provider_specialty")
    return union_with_label(
        "panel",
        {
            "card": cards.withColumnRenamed("value", "figure"),
            "year": build_panel("total_payments", "source_year"),
            "specialty": top_per_group(
                specialties, ["selection_id"], "figure DESC, item", top, "place"
            ),
            "state": build_panel("state_payments", "state_name"),
        },
    ).select("selection_id", "panel", "item", "figure")


def trends(star: Star, selections: Selections) -> DataFrame:
    """Return yearly payments per selection for the provider, specialty, geography and procedure pages."""
    trends_by_page = {
        page: evaluate_selections(
            star,
            [measure],
            restrict_selections(selections, SLICERS[page]),
            ["source_year"],
        ).toDF("selection_id", "source_year", "total_payments")
        for page, measure in TRENDS.items()
    }
    return union_with_label("page", trends_by_page).select(
        "selection_id", "page", "source_year", "total_payments"
    )


def provider_table(star: Star, filters: Filters | None = None) -> DataFrame:
    """Return totals, unit costs and peer benchmark measures by provider, specialty and state."""
    measures = (
        "total_payments",
        "total_services",
        "total_beneficiary_lines",
        "payment_per_service",
        "payment_per_beneficiary",
        "avg_percentile_rank",
        "avg_relative_cost_ratio",
    )
    return evaluate(
        star,
        measures,
        ["rendering_npi", "provider_name", "provider_specialty", "provider_state"],
        filters,
    )


def provider_procedure_mix(
    star: Star, filters: Filters | None = None, top: int = TOP_PROCEDURES
) -> DataFrame:
    """Return each provider's top procedures by payment in the latest year.

    Names are joined after the top-N filter, so the joins process fewer rows.
    """
    payments = evaluate(
        star, ["service_line_payments"], ["rendering_npi", "hcpcs_code"], filters
    )
    top_procedures = top_per_group(
        payments,
        ["rendering_npi"],
        "service_line_payments DESC, hcpcs_code",
        top,
        "payment_rank",
    )
    top_procedures = with_dimension(
        top_procedures, star, "dim_provider", ["provider_name"]
    )
    return with_dimension(
        top_procedures, star, "dim_hcpcs", ["hcpcs_description"], skewed=True
    ).select(
        "rendering_npi",
        "provider_name",
        "payment_rank",
        "hcpcs_code",
        "hcpcs_description",
        "service_line_payments",
    )


def provider_scatter(star: Star, filters: Filters | None = None) -> DataFrame:
    """Return cost vs. peer percentile points: one per provider, and one per provider and flag for the outlier page."""
    grains_by_page = {
        "provider": ["rendering_npi"],
        "outliers": ["rendering_npi", "is_high_cost_outlier"],
    }
    measures = [
        "payment_per_beneficiary",
        "avg_relative_cost_ratio",
        "avg_percentile_rank",
    ]
    return evaluate_grains(star, measures, grains_by_page, filters).withColumnRenamed(
        "grain", "page"
    )


def specialty_table(
    star: Star, filters: Filters | None = None, top: int = TOP_SEGMENTS
) -> DataFrame:
    """Return the specialty measures, ranked by payments."""
    return _rank_by_payments(star, "specialty", filters, top)


def geography_table(
    star: Star, filters: Filters | None = None, top: int = TOP_SEGMENTS
) -> DataFrame:
    """Return the state measures with each state's region, ranked by payments. Unmapped states share one row."""
    return _rank_by_payments(star, "geography", filters, top)


def procedure_table(
    star: Star, filters: Filters | None = None, top: int = TOP_SEGMENTS
) -> DataFrame:
    """Return the procedure measures, ranked by payments. Payment per service is volume-weighted."""
    return _rank_by_payments(star, "procedure", filters, top)


def procedure_specialties(star: Star, filters: Filters | None = None) -> DataFrame:
    """Return latest-year payments for the selected procedures by billing specialty."""
    return evaluate(star, ["mix_payments"], ["provider_specialty"], filters)


def procedure_geography(star: Star, filters: Filters | None = None) -> DataFrame:
    """Return each procedure's latest-year payments by state.

    The service line fact has no state column, so the provider's latest state is used.
    """
    payments = evaluate(
        star, ["service_line_payments"], ["hcpcs_code", "latest_state"], filters
    )
    payments = payments.withColumnRenamed("latest_state", "provider_state")
    return (
        with_dimension(payments, star, "dim_geography", ["state_code", "state_name"])
        .groupBy("hcpcs_code", "state_code", "state_name")
        .agg(*aliased_columns(service_line_payments="sum(service_line_payments)"))
    )


def outlier_list(
    star: Star, filters: Filters | None = None, flagged_only: bool = True
) -> DataFrame:
    """Return the outlier review list: provider-years with provider names and peer benchmark measures."""
    df = fact_rows(star, "fact_provider_year", ["provider_name"], filters)
    return (df.where("is_high_cost_outlier") if flagged_only else df).selectExpr(
        "rendering_npi",
        "source_year",
        "provider_name",
        "provider_specialty",
        "provider_state",
        "payment_per_beneficiary",
        "specialty_median_payment_per_beneficiary",
        "percentile_rank_payment_per_beneficiary",
        "relative_cost_ratio_beneficiary",
        "robust_z_payment_per_beneficiary",
        "outlier_methods_triggered_count",
        DISCLAIMER_COLUMN,
    )


def model_table(star: Star, filters: Filters | None = None) -> DataFrame:
    """Return actual and predicted values for both models, with provider names."""
    return fact_rows(
        star, "fact_model_predictions", ["provider_name"], filters
    ).selectExpr(
        "rendering_npi",
        "source_year",
        "model",
        "provider_name",
        "actual_value",
        "predicted_value",
        "predicted_probability",
    )


def _rank_by_payments(
    star: Star, page: str, filters: Filters | None, top: int
) -> DataFrame:
    """Build the table for `page`, ranked by payments with ties broken by the first grouping column."""
    group_by, column_measures = RANKED_TABLES[page]
    aggregated = evaluate(star, list(column_measures.values()), group_by, filters).toDF(
        *group_by, *column_measures
    )
    order_by = [F.desc_nulls_last("total_payments"), F.asc_nulls_last(group_by[0])]
    return with_row_number(aggregated, [], order_by, "payment_rank").selectExpr(
        "*", f"payment_rank <= {top} AS in_top_{top}"
    )

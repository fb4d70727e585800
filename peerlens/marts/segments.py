"""Yearly spending by specialty and by practice state, rolled up from the provider-year table."""

from pyspark.sql import DataFrame

from peerlens.functions.expressions import aliased_columns
from peerlens.operators.combine import melt
from peerlens.operators.order_statistics import MEDIAN, group_quantiles
from peerlens.operators.panel import with_change, with_share

SPECIALTY_YEAR = ("provider_specialty", "source_year")
UNIT_COSTS = ("payment_per_beneficiary", "payment_per_service")


def specialty_totals(provider_year: DataFrame) -> DataFrame:
    """Compute `specialty_year` without the medians, in a single pass."""
    return _segment_totals(
        provider_year.where("provider_specialty IS NOT NULL"),
        "specialty",
        specialty_avg_payment_per_beneficiary="avg(payment_per_beneficiary)",
        payment_per_provider="sum(provider_total_payment) / count(*)",
        services_per_provider="sum(provider_total_services) / count(*)",
    )


def specialty_year(provider_year: DataFrame) -> DataFrame:
    """Aggregate volume, spending, unit costs, spending share and year-over-year change by specialty and year."""
    costs = melt(
        provider_year.where("provider_specialty IS NOT NULL"),
        SPECIALTY_YEAR,
        UNIT_COSTS,
        "cost",
        "double",
    )
    pivot_exprs = {
        f"specialty_median_{cost}": f"max(p50) FILTER (WHERE cost = '{cost}')"
        for cost in UNIT_COSTS
    }
    medians = group_quantiles(costs, [*SPECIALTY_YEAR, "cost"], "value", MEDIAN)
    totals = specialty_totals(provider_year)
    insert_index = totals.columns.index("payment_per_provider")
    joined = totals.join(
        medians.groupBy(*SPECIALTY_YEAR).agg(*aliased_columns(**pivot_exprs)),
        list(SPECIALTY_YEAR),
        "left",
    )
    return joined.selectExpr(
        *totals.columns[:insert_index], *pivot_exprs, *totals.columns[insert_index:]
    )


def state_year(provider_year: DataFrame) -> DataFrame:
    """Aggregate volume, spending, spending share and year-over-year change by practice state and year."""
    return _segment_totals(
        provider_year.where("provider_state != ''"),
        "state",
        payment_per_provider="sum(provider_total_payment) / count(*)",
        payment_per_beneficiary="try_divide(sum(provider_total_payment), sum(provider_total_beneficiaries))",
    )


def _segment_totals(providers: DataFrame, segment: str, **avg_exprs: str) -> DataFrame:
    segment_col = f"provider_{segment}"
    payment_col = f"{segment}_total_payment"
    sum_exprs = {
        f"{segment}_total_beneficiary_lines": "sum(provider_total_beneficiaries)",
        f"{segment}_total_services": "sum(provider_total_services)",
        payment_col: "sum(provider_total_payment)",
    }
    totals = providers.groupBy(segment_col, "source_year").agg(
        *aliased_columns(provider_count="count(*)", **sum_exprs, **avg_exprs)
    )
    shares = with_share(
        totals, "source_year", payment_col, f"{segment}_share_of_national_spend"
    )
    return with_change(
        shares, [segment_col], "source_year", {"yoy_payment": payment_col}
    )

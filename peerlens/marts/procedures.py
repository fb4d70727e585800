"""Spending by procedure. Service lines are skewed: one common procedure can account for a large share of them."""

from pyspark.sql import DataFrame

from peerlens.functions.expressions import aliased_columns
from peerlens.operators.hot_groups import apply_by_group_size
from peerlens.operators.order_statistics import (
    MEDIAN,
    quantiles_by_counting,
    quantiles_by_sorting,
)
from peerlens.operators.panel import filter_latest_period, with_change
from peerlens.sources.scratch import materialize

PROCEDURE_YEAR = ("hcpcs_code", "source_year")


def procedure_totals(lines: DataFrame) -> DataFrame:
    """Compute `procedure_year` without the median and year-over-year change."""
    return _join_provider_counts(
        _totals_with_line_counts(lines), _provider_counts(lines)
    )


def procedure_year(lines: DataFrame) -> DataFrame:
    """Aggregate provider count, volume, spending, year-over-year change and prices by procedure and year.

    The mean and median price use one value per line; they are not weighted by volume. One pass computes sums and
    counts, and a second computes both the provider count and the median. Only hot groups need additional passes.
    """

    def aggregate_regular_groups(df: DataFrame) -> DataFrame:
        provider_count_expr = "bigint(size(collect_set(rendering_npi)))"
        return quantiles_by_sorting(
            df, PROCEDURE_YEAR, MEDIAN, provider_count=provider_count_expr
        )

    def aggregate_hot_groups(df: DataFrame) -> DataFrame:
        medians = quantiles_by_counting(df, PROCEDURE_YEAR, MEDIAN)
        return _provider_counts(df).join(medians, list(PROCEDURE_YEAR), "left")

    totals = materialize(_totals_with_line_counts(lines))
    prices = lines.selectExpr(
        *PROCEDURE_YEAR, "rendering_npi", "avg_payment_amt AS value"
    )
    stats = apply_by_group_size(
        prices,
        PROCEDURE_YEAR,
        aggregate_regular_groups,
        aggregate_hot_groups,
        sizes=totals,
    )
    joined = _join_provider_counts(
        totals, stats.withColumnRenamed("p50", "median_payment_per_service")
    )
    return with_change(
        joined, ["hcpcs_code"], "source_year", {"yoy_payment": "total_payment"}
    )


def procedure_specialty_mix(lines: DataFrame) -> DataFrame:
    """Aggregate the latest year by procedure and specialty. Lines with a null specialty form their own group."""
    return (
        filter_latest_period(lines, "source_year")
        .groupBy("hcpcs_code", "provider_specialty", "source_year")
        .agg(
            *aliased_columns(
                provider_count="count(DISTINCT rendering_npi)",
                total_services="sum(total_services)",
                total_payment="sum(est_total_payment)",
            )
        )
    )


def _totals_with_line_counts(lines: DataFrame) -> DataFrame:
    # min() on a string column would make Spark sort every line, including long descriptions. Pre-aggregating by
    # description lets the pass over the lines use a hash aggregate.
    partial_totals = lines.groupBy(
        *PROCEDURE_YEAR, "hcpcs_description", "is_drug_code"
    ).agg(
        *aliased_columns(
            services="sum(total_services)",
            beneficiaries="sum(total_beneficiaries)",
            payment="sum(est_total_payment)",
            price_sum="sum(avg_payment_amt)",
            price_count="count(avg_payment_amt)",
            lines="count(*)",
        )
    )
    agg_exprs = {
        "total_services": "sum(services)",
        "total_beneficiary_lines": "sum(beneficiaries)",
        "total_payment": "sum(payment)",
        "avg_payment_per_service": "try_divide(sum(price_sum), sum(price_count))",
        "count": "sum(lines)",
    }
    return partial_totals.groupBy(*PROCEDURE_YEAR).agg(
        *aliased_columns(
            hcpcs_description="min(hcpcs_description)",
            is_drug_code="min(is_drug_code)",
            **agg_exprs,
        )
    )


def _provider_counts(lines: DataFrame) -> DataFrame:
    return lines.groupBy(*PROCEDURE_YEAR).agg(
        *aliased_columns(provider_count="count(DISTINCT rendering_npi)")
    )


def _join_provider_counts(totals: DataFrame, provider_counts: DataFrame) -> DataFrame:
    leading_cols = (
        "hcpcs_code",
        "hcpcs_description",
        "is_drug_code",
        "source_year",
        "provider_count",
    )
    joined = totals.join(provider_counts, list(PROCEDURE_YEAR), "left")
    return joined.selectExpr(
        *leading_cols, f"* EXCEPT (count, {', '.join(leading_cols)})"
    )

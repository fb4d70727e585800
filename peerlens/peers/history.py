"""Outlier history per provider. One flagged year is often due to chance, but consecutive ones rarely are."""

from pyspark.sql import DataFrame

from peerlens.functions.expressions import over
from peerlens.marts.providers import PROVIDER_YEAR
from peerlens.operators.panel import join_panels
from peerlens.peers.outliers import (
    DEFAULT_RULES,
    DISCLAIMER_COLUMN,
    OutlierRules,
    with_outlier_flags,
)


def outlier_history(
    provider_year: DataFrame, benchmark: DataFrame, rules: OutlierRules = DEFAULT_RULES
) -> DataFrame:
    """Return every flagged provider-year with the provider's history up to that year.

    `flagged_in_a_row` counts consecutive calendar years, so a year with no service lines or no flag resets it. The
    `prior_` columns describe the previous year in which the provider billed. `excess_payment` is the amount paid above
    the peer median for the same number of beneficiaries. No shuffle is needed on the warehouse's bucketed tables.
    """
    flags_df = with_outlier_flags(benchmark, rules).selectExpr(
        *PROVIDER_YEAR,
        "is_high_cost_outlier AS flagged",
        "percentile_rank_payment_per_beneficiary AS percentile_rank",
        "specialty_median_payment_per_beneficiary AS peer_median",
    )
    provider_window = over(["rendering_npi"], "source_year")
    outliers_df = (
        join_panels(provider_year, flags_df, "rendering_npi", "source_year", "left")
        .selectExpr(
            *PROVIDER_YEAR,
            "provider_specialty",
            "percentile_rank",
            f"lag(source_year) {provider_window} AS prior_year",
            f"lag(percentile_rank) {provider_window} AS prior_percentile_rank",
            f"count(*) {provider_window} AS years_observed",
            "provider_total_payment - peer_median * provider_total_beneficiaries AS excess_payment",
            "flagged",
            f"(lag(flagged) {provider_window} AND lag(source_year) {provider_window} = source_year - 1) IS TRUE AS goes_on",
        )
        .where("flagged")
    )
    return outliers_df.selectExpr(
        "* EXCEPT (flagged, goes_on)",
        f"sum(excess_payment) {provider_window} AS excess_payment_so_far",
        f"count(*) {provider_window} AS years_flagged",
        f"source_year + 1 - max(if(goes_on, NULL, source_year)) {provider_window} AS flagged_in_a_row",
        DISCLAIMER_COLUMN,
    )

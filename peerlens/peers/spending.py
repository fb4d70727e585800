"""Decomposition of a provider's or state's spending relative to its peers into price, intensity and procedure mix.

Each service line gets four amounts. Each successive amount replaces one more factor with its peer equivalent:

    actual_payment          actual services at actual local prices
    standardized_payment    actual services at national prices
    procedure_expected      beneficiaries times the specialty's per-beneficiary rate for the same procedure and place
    specialty_expected      beneficiaries times the specialty's per-beneficiary rate across all procedures

The product of the three ratios between successive amounts is the overall actual-to-expected ratio.
"""

from pyspark.sql import DataFrame

from peerlens.functions.expressions import aliased_columns, over
from peerlens.marts.providers import PROVIDER_YEAR
from peerlens.operators.combine import join_null_safe
from peerlens.peers.benchmark import IS_PEER, MIN_PEERS, PEER_GROUP, peer_group_sizes
from peerlens.sources.scratch import materialize

SERVICE_KEYS = ("hcpcs_code", "place_of_service")
IS_PRICED = "total_beneficiaries > 0 AND est_total_payment > 0 AND avg_payment_amt > 0 AND avg_standardized_amt > 0"

INDEXES = {
    "price_index": "try_divide(actual_payment, standardized_payment)",
    "intensity_index": "try_divide(standardized_payment, procedure_expected)",
    "mix_index": "try_divide(procedure_expected, specialty_expected)",
}


def spending_drivers(
    service_lines: DataFrame, provider_year: DataFrame, min_peers: int = MIN_PEERS
) -> DataFrame:
    """Compute the four amounts and three indexes per year and `member` of each `grain` ('provider' or 'state').

    Includes only lines with positive beneficiaries and amounts, and only providers with a reliable peer group. Each
    line's specialty and state come from `provider_year`, which should be a materialized table.
    """
    reliable_groups_df = materialize(
        peer_group_sizes(provider_year).where(f"peer_group_size >= {min_peers}")
    )
    peers_df = provider_year.where(IS_PEER).join(
        reliable_groups_df, list(PEER_GROUP), "left_semi"
    )
    # Pre-aggregate repeated lines so that each provider-year has at most one row per service.
    # Total payment divided by average payment recovers the published service count, before rounding.
    line_aggs = aliased_columns(
        beneficiaries="sum(total_beneficiaries)",
        actual="sum(est_total_payment)",
        standardized="sum(est_total_payment / avg_payment_amt * avg_standardized_amt)",
    )
    provider_services_df = (
        service_lines.where(IS_PRICED)
        .groupBy(*PROVIDER_YEAR, *SERVICE_KEYS)
        .agg(*line_aggs)
    )
    peer_services_df = materialize(
        provider_services_df.join(
            peers_df.select("rendering_npi", *PEER_GROUP, "provider_state"),
            list(PROVIDER_YEAR),
        )
    )
    amount_aggs = aliased_columns(
        actual_payment="sum(actual)",
        standardized_payment="sum(standardized)",
        procedure_expected="sum(beneficiaries * procedure_rate)",
        specialty_expected="sum(beneficiaries * specialty_rate)",
    )
    return (
        join_null_safe(
            peer_services_df,
            materialize(_peer_rates(peer_services_df)),
            [*PEER_GROUP, *SERVICE_KEYS],
        )
        .selectExpr(
            "*",
            "stack(2, 'provider', rendering_npi, 'state', provider_state) AS (grain, member)",
        )
        .groupBy("grain", "member", "source_year")
        .agg(*amount_aggs)
        .select("*", *aliased_columns(**INDEXES))
    )


def _peer_rates(peer_services_df: DataFrame) -> DataFrame:
    """Compute each peer group's standardized payment per beneficiary, per service and across all services."""
    totals_df = peer_services_df.groupBy(*PEER_GROUP, *SERVICE_KEYS).agg(
        *aliased_columns(paid="sum(standardized)", people="sum(beneficiaries)")
    )
    peer_window = over(PEER_GROUP)
    rates = aliased_columns(
        procedure_rate="paid / people",
        specialty_rate=f"sum(paid) {peer_window} / sum(people) {peer_window}",
    )
    return totals_df.select(*PEER_GROUP, *SERVICE_KEYS, *rates)

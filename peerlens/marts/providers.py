"""The provider-year table, which feeds the peer benchmark, most aggregates and both models."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from peerlens.functions.expressions import aliased_columns
from peerlens.operators.panel import with_change

PROVIDER_YEAR = ("rendering_npi", "source_year")
# Partition column for tables that are updated per provider.
PROVIDER_BUCKET = "pmod(hash(rendering_npi), 16) AS provider_bucket"

ATTRIBUTES = (
    "provider_name",
    "provider_entity_type",
    "provider_specialty",
    "provider_state",
    "provider_zip5",
    "provider_ruca_code",
    "provider_ruca_desc",
    "is_participating",
)
SEGMENT_ATTRIBUTES = ("provider_specialty", "provider_state")

# Beneficiaries are summed over lines, so a patient counts once for every procedure received.
TOTALS = {
    "service_line_count": "count(*)",
    "provider_total_beneficiaries": "sum(total_beneficiaries)",
    "provider_total_services": "sum(total_services)",
    "provider_total_payment": "sum(est_total_payment)",
    "provider_total_submitted_charge": "sum(total_services * avg_submitted_charge)",
    "provider_total_allowed_amount": "sum(total_services * avg_allowed_amt)",
}

RATIOS = {
    "payment_per_service": "try_divide(provider_total_payment, provider_total_services)",
    "services_per_beneficiary": "try_divide(provider_total_services, provider_total_beneficiaries)",
    "payment_per_beneficiary": "try_divide(provider_total_payment, provider_total_beneficiaries)",
    "payment_to_allowed_ratio": "try_divide(provider_total_payment, provider_total_allowed_amount)",
}


def provider_totals(
    lines: DataFrame,
    attributes: Sequence[str] = ATTRIBUTES,
    only: DataFrame | None = None,
) -> DataFrame:
    """Compute the single-year columns of `provider_year`, optionally restricted to the provider-years in `only`.

    If `only` is small enough to broadcast, Spark pushes the semi join down to the lines. Otherwise it filters the
    totals, since joining the lines directly would send all of a hot provider's lines to one task.
    """
    # min() on a string column would make Spark sort every line. A provider's attributes rarely vary between lines, so
    # pre-aggregating by attribute values uses a hash aggregate and leaves about one row per provider-year.
    sums = {
        **TOTALS,
        "price_sum": "sum(avg_payment_amt)",
        "price_count": "count(avg_payment_amt)",
        "n_near_suppression_lines": "count_if(is_near_suppression_threshold)",
    }
    totals = (
        lines.withColumnRenamed("provider_last_or_org_name", "provider_name")
        .groupBy(*PROVIDER_YEAR, *attributes)
        .agg(*aliased_columns(**sums))
        .transform(merge_totals, attributes, list(sums))
    )
    # Counting codes separately keeps the totals out of the set aggregation and lets Spark prune the join when the
    # count is unused. Set size is bounded by the number of procedure codes, regardless of a provider's line count.
    code_counts = lines.groupBy(*PROVIDER_YEAR).agg(
        *aliased_columns(distinct_hcpcs_codes="bigint(size(collect_set(hcpcs_code)))")
    )
    if only is not None:
        totals, code_counts = (
            df.join(only, list(PROVIDER_YEAR), "left_semi")
            for df in (totals, code_counts)
        )
    return totals.join(code_counts, list(PROVIDER_YEAR), "left").selectExpr(
        *PROVIDER_YEAR,
        *attributes,
        "distinct_hcpcs_codes",
        *TOTALS,
        "try_divide(price_sum, price_count) AS provider_avg_payment_per_service_line",
        *(f"{sql} AS {name}" for name, sql in RATIOS.items()),
        "n_near_suppression_lines",
    )


def merge_totals(
    parts: DataFrame, attributes: Sequence[str], sums: Sequence[str]
) -> DataFrame:
    """Merge partial aggregates by provider-year. Conflicting attributes resolve deterministically to the minimum."""
    agg_exprs = {
        **{name: f"min({name})" for name in attributes},
        **{name: f"sum({name})" for name in sums},
    }
    return parts.groupBy(*PROVIDER_YEAR).agg(*aliased_columns(**agg_exprs))


def with_yearly_change(totals: DataFrame) -> DataFrame:
    """Add the change in payment and services since each provider's previous observed year."""
    yoy_cols = {
        "yoy_payment": "provider_total_payment",
        "yoy_services": "provider_total_services",
    }
    return with_change(totals, ["rendering_npi"], "source_year", yoy_cols)


def provider_year(
    lines: DataFrame, attributes: Sequence[str] = ATTRIBUTES
) -> DataFrame:
    """Return one row per provider and year with attributes, totals, unit costs and year-over-year change."""
    return with_yearly_change(provider_totals(lines, attributes))

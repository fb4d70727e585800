"""The report's semantic model: measures, grouping and filter attributes, and star schema relationships."""

from dataclasses import dataclass

from peerlens.functions.expressions import literal
from peerlens.ml.specs import HIGH_COST_MODEL, PAYMENT_MODEL
from peerlens.operators.rollups import (
    AggregateSpec,
    count_of,
    count_distinct_low_cardinality,
    count_distinct_high_cardinality,
    max_of,
    sum_of,
)
from peerlens.peers.outliers import DISCLAIMER


@dataclass(frozen=True)
class Measure:
    """An aggregate over one fact table, with a default value for groups that have no rows in it.

    For provider-level facts, `formula` has one `{}` placeholder per aggregate in `totals`, which can be rolled up.
    """

    fact: str
    formula: str
    totals: tuple[AggregateSpec, ...] = ()
    when_empty: str = "NULL"

    @property
    def sql(self) -> str:
        return self.formula.format(*(agg.direct for agg in self.totals))


@dataclass(frozen=True)
class Dimension:
    """A dimension's primary key, the foreign key in fact tables, and its attributes as `name: column`."""

    key: str
    fact_column: str
    attributes: dict[str, str]


def _identity_mapping(*columns: str) -> dict[str, str]:
    return {column: column for column in columns}


# The year, specialty and place-of-service dimensions contain only their key, so they are never joined.
DIMENSIONS = {
    "dim_geography": Dimension(
        "state_code",
        "provider_state",
        _identity_mapping(
            "state_code", "state_name", "census_region", "census_division"
        ),
    ),
    "dim_hcpcs": Dimension(
        "hcpcs_code",
        "hcpcs_code",
        _identity_mapping("hcpcs_description", "is_drug_code"),
    ),
    "dim_provider": Dimension(
        "rendering_npi",
        "rendering_npi",
        {
            **_identity_mapping(
                "provider_name",
                "provider_entity_type",
                "provider_zip5",
                "is_participating_latest",
            ),
            **_identity_mapping(
                "provider_ruca_code",
                "provider_ruca_desc",
                "first_observed_year",
                "last_observed_year",
            ),
            "latest_specialty": "provider_specialty",
            "latest_state": "provider_state",
        },
    ),
}

# Columns each table can be grouped and filtered by without a join. A table is related to every dimension whose
# `fact_column` is listed for it. The model metrics table has no relationships, so filters do not affect it.
FACT_ATTRIBUTES = {
    "fact_provider_year": (
        "source_year",
        "rendering_npi",
        "provider_specialty",
        "provider_state",
        "is_high_cost_outlier",
    ),
    "fact_provider_service_year": (
        "source_year",
        "rendering_npi",
        "hcpcs_code",
        "place_of_service",
    ),
    "fact_specialty_year": ("source_year", "provider_specialty"),
    "fact_state_year": ("source_year", "provider_state"),
    "fact_procedure_year": ("source_year", "hcpcs_code"),
    "fact_procedure_specialty_mix": ("source_year", "hcpcs_code", "provider_specialty"),
    "fact_model_predictions": ("source_year", "rendering_npi", "model"),
    "dim_model_metrics": (),
}


def _fact_measures(
    fact: str,
    when_empty: str = "NULL",
    **aggregates: str | AggregateSpec | tuple[AggregateSpec, AggregateSpec],
) -> dict[str, Measure]:
    """Build measures from SQL expressions, single aggregates, or (numerator, denominator) pairs."""

    def build_measure(
        aggregate: str | AggregateSpec | tuple[AggregateSpec, AggregateSpec],
    ) -> Measure:
        if isinstance(aggregate, str):
            return Measure(fact, aggregate, (), when_empty)
        if isinstance(aggregate, AggregateSpec):
            return Measure(fact, "{}", (aggregate,), when_empty)
        return Measure(fact, "try_divide({}, {})", aggregate, when_empty)

    return {name: build_measure(aggregate) for name, aggregate in aggregates.items()}


def _mean(expr: str) -> tuple[AggregateSpec, AggregateSpec]:
    return sum_of(expr), count_of(expr)


_PAYMENTS = sum_of("provider_total_payment")
_SERVICES = sum_of("provider_total_services")
_BENEFICIARIES = sum_of("provider_total_beneficiaries")
_ALLOWED = sum_of("provider_total_allowed_amount")
_PROVIDER_COUNT = count_distinct_high_cardinality("rendering_npi")
_BENCHMARKABLE_COUNT = count_distinct_high_cardinality(
    "rendering_npi", where="benchmark_reliable"
)
_HIGH_COST_COUNT = count_distinct_high_cardinality(
    "rendering_npi", where="is_high_cost_outlier"
)

# Ratios are computed from totals, not by averaging row-level ratios. Provider counts on the specialty, state and
# procedure facts are sums of yearly counts, so they count a provider once per year.
MEASURES = {
    **_fact_measures(
        "fact_provider_year",
        total_payments=_PAYMENTS,
        total_services=_SERVICES,
        total_beneficiary_lines=_BENEFICIARIES,
        total_submitted_charges=sum_of("provider_total_submitted_charge"),
        total_allowed_amount=_ALLOWED,
        payment_per_provider=(_PAYMENTS, _PROVIDER_COUNT),
        payment_per_beneficiary=(_PAYMENTS, _BENEFICIARIES),
        payment_per_service=(_PAYMENTS, _SERVICES),
        payment_to_allowed_ratio=(_PAYMENTS, _ALLOWED),
        avg_peer_median=_mean("specialty_median_payment_per_beneficiary"),
        avg_percentile_rank=_mean("percentile_rank_payment_per_beneficiary"),
        avg_relative_cost_ratio=_mean("relative_cost_ratio_beneficiary"),
        avg_robust_z=_mean("robust_z_payment_per_beneficiary"),
        high_cost_provider_rate=(_HIGH_COST_COUNT, _BENCHMARKABLE_COUNT),
        current_year=max_of("fact_year"),
    ),
    **_fact_measures(
        "fact_provider_year",
        when_empty="0",
        provider_years=count_of("*"),
        provider_count=_PROVIDER_COUNT,
        benchmarkable_provider_count=_BENCHMARKABLE_COUNT,
        high_cost_provider_count=_HIGH_COST_COUNT,
    ),
    **_fact_measures(
        "fact_provider_year",
        when_empty=literal(DISCLAIMER),
        methodology_disclaimer=literal(DISCLAIMER),
    ),
    **_fact_measures(
        "fact_specialty_year",
        specialty_payments="sum(specialty_total_payment)",
        specialty_services="sum(specialty_total_services)",
        specialty_beneficiary_lines="sum(specialty_total_beneficiary_lines)",
        specialty_provider_count="sum(provider_count)",
        specialty_payment_per_provider="try_divide(sum(specialty_total_payment), sum(provider_count))",
        specialty_share="avg(specialty_share_of_national_spend)",
        specialty_latest_median_price="max_by(specialty_median_payment_per_service, source_year)",
    ),
    **_fact_measures(
        "fact_state_year",
        state_payments="sum(state_total_payment)",
        state_provider_count="sum(provider_count)",
        state_payment_per_provider="try_divide(sum(state_total_payment), sum(provider_count))",
        state_payment_per_beneficiary="try_divide(sum(state_total_payment), sum(state_total_beneficiary_lines))",
        state_share="avg(state_share_of_national_spend)",
    ),
    **_fact_measures(
        "fact_procedure_year",
        procedure_payments="sum(total_payment)",
        procedure_services="sum(total_services)",
        procedure_provider_count="sum(provider_count)",
        procedure_payment_per_service="try_divide(sum(total_payment), sum(total_services))",
    ),
    **_fact_measures(
        "fact_provider_service_year",
        service_line_payments=sum_of("est_total_payment"),
        service_line_volume=sum_of("total_services"),
    ),
    **_fact_measures(
        "fact_provider_service_year",
        when_empty="0",
        distinct_procedures=count_distinct_low_cardinality("hcpcs_code"),
    ),
    **_fact_measures("fact_procedure_specialty_mix", mix_payments="sum(total_payment)"),
    **_fact_measures(
        "fact_model_predictions",
        avg_predicted_payment=_mean(
            f"if(model = '{PAYMENT_MODEL.name}', predicted_value, NULL)"
        ),
        avg_actual_payment=_mean(
            f"if(model = '{PAYMENT_MODEL.name}', actual_value, NULL)"
        ),
        avg_predicted_probability=_mean(
            f"if(model = '{HIGH_COST_MODEL.name}', predicted_probability, NULL)"
        ),
    ),
    **{
        f"{prefix}_{metric.lower().replace(' ', '_')}": Measure(
            "dim_model_metrics",
            f"sum(metric_value) FILTER (WHERE model = '{model.title}' AND metric = '{metric}')",
        )
        for prefix, model in (
            ("payment_model", PAYMENT_MODEL),
            ("high_cost_model", HIGH_COST_MODEL),
        )
        for metric in model.metrics
    },
}

# Maps each growth measure to the base measure it compares against the previous calendar year.
GROWTH_MEASURES = {
    "yoy_payment_pct_change": "total_payments",
    "yoy_services_pct_change": "total_services",
}

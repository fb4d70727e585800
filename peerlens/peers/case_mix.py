"""Multivariate outlier detection on each provider's practice pattern relative to its peers.

The three cost rules are univariate. Here each provider-year is described by eight features, each standardized by
the median and spread of its peer group, and scored by its Mahalanobis distance from the typical provider. This also
detects providers whose feature values are common individually but rare in combination.
"""

from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame

from peerlens.functions.expressions import literal, aliased_columns
from peerlens.marts.providers import PROVIDER_YEAR
from peerlens.operators.combine import join_null_safe, melt
from peerlens.operators.order_statistics import group_quantiles
from peerlens.peers.benchmark import MIN_PEERS, PEER_GROUP
from peerlens.peers.outliers import DISCLAIMER_COLUMN, RULE_FLAGS
from peerlens.sources.scratch import materialize

SCALE_FEATURES = {
    "patient_volume": "ln(provider_total_beneficiaries)",
    "service_intensity": "ln(services_per_beneficiary)",
    "service_price": "ln(payment_per_service)",
}

# Aggregates over a provider's procedures, weighted by services. `procedure_divergence` is the Kullback-Leibler
# divergence of the provider's procedure mix from its peers' mix.
MIX_FEATURES = {
    "procedure_breadth": "ln(count(*))",
    "procedure_concentration": "sum(services * services) / (sum(services) * sum(services))",
    "procedure_divergence": "sum(services * ln(services / peer_share)) / sum(services) - ln(sum(services))",
    "drug_share": "sum(drug_services) / sum(services)",
    "facility_share": "sum(facility_services) / sum(services)",
}

FEATURES = (*SCALE_FEATURES, *MIX_FEATURES)
COHORT_KEYS = ("cohort", "source_year")

# The 99.9th percentile of the chi-squared distribution with eight degrees of freedom, one per feature. Real features
# have much heavier tails than that distribution assumes, so exceeding it is necessary but not sufficient for a flag.
MIN_SQUARED_DISTANCE = 26.124
FLAG_RATE = 0.001

# The middle 80% of a normal distribution spans this many standard deviations.
NORMAL_INTERDECILE_RANGE = 2.5631
SCALE_LEVELS = {"p10": 0.1, "p50": 0.5, "p90": 0.9}

# Correlations are estimated from z-scores clipped to +/-CLIP, so that anomalies do not dominate the estimate,
# and shrunk towards 0 by SHRINKAGE, so that the matrix is always invertible.
CLIP, SHRINKAGE = 3.0, 0.1

# A feature often has the same value for most of a cohort (e.g. no drugs billed), so its spread is floored at this
# value, which is 5% of a volume or price and five percentage points of a share.
MIN_SPREAD = 0.05


def case_mix_anomalies(
    service_lines: DataFrame,
    provider_year: DataFrame,
    outliers: DataFrame,
    min_peers: int = MIN_PEERS,
    flag_rate: float = FLAG_RATE,
) -> DataFrame:
    """Return every provider-year with its `anomaly_score`, top contributing feature and cost rule flags.

    The highest-scoring `flag_rate` fraction of provider-years is flagged as anomalous, excluding any whose scores are
    consistent with normally distributed features.

    Providers with no specialty, or in a specialty with fewer than `min_peers` providers, are pooled into one cohort
    per year. A feature that cannot be computed is imputed with the cohort median.
    """
    z_scores_df = _standardize_features(
        _build_features(service_lines, _with_cohort(provider_year, min_peers))
    )
    precision = _precision_matrix(z_scores_df)
    contribution_exprs = {
        feature: f"{feature} * ({' + '.join(f'{literal(weight)} * {other}' for other, weight in zip(FEATURES, row))})"
        for feature, row in zip(FEATURES, precision)
    }
    squared_distance = f"greatest({' + '.join(FEATURES)}, 0D)"
    contribution_structs = ", ".join(
        f"named_struct('part', {feature}, 'trait', '{feature}')" for feature in FEATURES
    )
    scored_df = materialize(
        z_scores_df.select(
            *PROVIDER_YEAR, "provider_specialty", *aliased_columns(**contribution_exprs)
        ).selectExpr(
            *PROVIDER_YEAR,
            "provider_specialty",
            f"{squared_distance} AS squared_distance",
            f"if({squared_distance} > 0, greatest({contribution_structs}).trait, NULL) AS leading_trait",
        )
    )
    (threshold,) = group_quantiles(
        scored_df, [], "squared_distance", {"rare": 1 - flag_rate}
    ).first()
    flags_df = outliers.select(*PROVIDER_YEAR, *RULE_FLAGS, "is_high_cost_outlier")
    return scored_df.join(flags_df, list(PROVIDER_YEAR), "left").selectExpr(
        *PROVIDER_YEAR,
        "provider_specialty",
        "sqrt(squared_distance) AS anomaly_score",
        f"squared_distance > greatest({literal(threshold)}, {literal(MIN_SQUARED_DISTANCE)}) AS is_case_mix_anomaly",
        "leading_trait",
        *(
            f"{flag} IS TRUE AS {flag}"
            for flag in (*RULE_FLAGS, "is_high_cost_outlier")
        ),
        DISCLAIMER_COLUMN,
    )


def _with_cohort(provider_year: DataFrame, min_peers: int) -> DataFrame:
    large_groups_df = (
        provider_year.groupBy(*PEER_GROUP).count().where(f"count >= {min_peers}")
    )
    cohorts_df = materialize(
        large_groups_df.selectExpr(*PEER_GROUP, "provider_specialty AS cohort")
    )
    return provider_year.join(cohorts_df, list(PEER_GROUP), "left")


def _build_features(service_lines: DataFrame, providers_df: DataFrame) -> DataFrame:
    volume_aggs = aliased_columns(
        services="double(sum(total_services))",
        drug_services="sum(if(is_drug_code, total_services, 0))",
        facility_services="sum(if(place_of_service = 'Facility', total_services, 0))",
    )
    mix_df = (
        service_lines.where("total_services > 0")
        .groupBy(*PROVIDER_YEAR, "hcpcs_code")
        .agg(*volume_aggs)
    )
    mix_df = materialize(
        mix_df.join(providers_df.select(*PROVIDER_YEAR, "cohort"), list(PROVIDER_YEAR))
    )
    procedure_totals_df = mix_df.groupBy(*COHORT_KEYS, "hcpcs_code").agg(
        *aliased_columns(services="sum(services)")
    )
    cohort_totals_df = procedure_totals_df.groupBy(*COHORT_KEYS).agg(
        *aliased_columns(cohort_services="sum(services)")
    )
    peer_mix_df = join_null_safe(
        procedure_totals_df, cohort_totals_df, COHORT_KEYS
    ).selectExpr(*COHORT_KEYS, "hcpcs_code", "services / cohort_services AS peer_share")
    mix_features_df = (
        join_null_safe(mix_df, materialize(peer_mix_df), [*COHORT_KEYS, "hcpcs_code"])
        .groupBy(*PROVIDER_YEAR)
        .agg(*aliased_columns(**MIX_FEATURES))
    )
    scale_features_df = providers_df.select(
        *PROVIDER_YEAR,
        "provider_specialty",
        "cohort",
        *aliased_columns(**SCALE_FEATURES),
    )
    return materialize(
        scale_features_df.join(mix_features_df, list(PROVIDER_YEAR), "left")
    )


def _standardize_features(features_df: DataFrame) -> DataFrame:
    """Centre and scale each feature within its cohort using quantiles, which are robust to outliers."""
    melted_df = melt(features_df, COHORT_KEYS, FEATURES, "trait", "double")
    stat_exprs = {
        "centre": "p50",
        "spread": f"greatest((p90 - p10) / {literal(NORMAL_INTERDECILE_RANGE)}, {literal(MIN_SPREAD)})",
    }
    pivot_exprs = {
        f"{feature}_{name}": f"max({sql}) FILTER (WHERE trait = '{feature}')"
        for feature in FEATURES
        for name, sql in stat_exprs.items()
    }
    quantiles_df = group_quantiles(
        melted_df, [*COHORT_KEYS, "trait"], "value", SCALE_LEVELS
    )
    cohort_stats_df = materialize(
        quantiles_df.groupBy(*COHORT_KEYS).agg(*aliased_columns(**pivot_exprs))
    )
    z_score_exprs = {
        feature: f"coalesce(({feature} - {feature}_centre) / {feature}_spread, 0)"
        for feature in FEATURES
    }
    joined_df = join_null_safe(features_df, cohort_stats_df, COHORT_KEYS, "left")
    return joined_df.select(
        *PROVIDER_YEAR, "provider_specialty", *aliased_columns(**z_score_exprs)
    )


def _precision_matrix(z_scores_df: DataFrame) -> np.ndarray:
    """Compute the inverse of the feature correlation matrix from a single row of summed cross products."""
    clipped_df = z_scores_df.select(
        *aliased_columns(
            **{
                feature: f"greatest(least({feature}, {CLIP}), -{CLIP})"
                for feature in FEATURES
            }
        )
    )
    pairs = [(i, i) for i in range(len(FEATURES))] + list(
        combinations(range(len(FEATURES)), 2)
    )
    sums = clipped_df.selectExpr(
        *(f"coalesce(sum({FEATURES[i]} * {FEATURES[j]}), 0D)" for i, j in pairs)
    ).first()
    gram_matrix = np.zeros((len(FEATURES), len(FEATURES)))
    for (i, j), total in zip(pairs, sums):
        gram_matrix[i, j] = gram_matrix[j, i] = total
    norms = np.sqrt(np.where(gram_matrix.diagonal() > 0, gram_matrix.diagonal(), 1))
    correlations = (1 - SHRINKAGE) * gram_matrix / np.outer(norms, norms)
    np.fill_diagonal(correlations, 1)
    return np.linalg.inv(correlations)

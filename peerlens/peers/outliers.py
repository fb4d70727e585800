"""Detection of providers whose payment per beneficiary is unusually high relative to their peers."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from peerlens.functions.expressions import literal, aliased_columns
from peerlens.marts.providers import PROVIDER_YEAR
from peerlens.operators.combine import full_outer_join_all

DISCLAIMER = "A statistical outlier stands apart from its peers, which is not in itself evidence of fraud or improper billing."
DISCLAIMER_COLUMN = f"{literal(DISCLAIMER)} AS methodology_disclaimer"

RULE_FLAGS = ("flag_percentile_method", "flag_iqr_method", "flag_robust_z_method")


@dataclass(frozen=True)
class OutlierRules:
    """Outlier thresholds: percentile rank (inclusive), IQRs above p75 (exclusive) and robust z-score (exclusive)."""

    percentile_rank: float = 0.90
    iqr_multiple: float = 1.5
    robust_z: float = 3.5


DEFAULT_RULES = OutlierRules()


def with_outlier_flags(
    benchmark: DataFrame, rules: OutlierRules = DEFAULT_RULES
) -> DataFrame:
    """Add a flag for each of the three rules, the number of rules triggered and an overall outlier flag.

    When a group's MAD is zero, the z-score, its flag and the count are null; the other two rules can still flag the
    provider. Unreliable rows have no statistics and are never flagged.
    """
    fence_offset = (
        f"{literal(rules.iqr_multiple)} * specialty_iqr_payment_per_beneficiary"
    )
    flag_columns = aliased_columns(
        flag_percentile_method=f"percentile_rank_payment_per_beneficiary >= {literal(rules.percentile_rank)}",
        flag_iqr_method=f"payment_per_beneficiary > specialty_p75_payment_per_beneficiary + {fence_offset}",
        flag_robust_z_method=f"robust_z_payment_per_beneficiary > {literal(rules.robust_z)}",
    )
    summary_columns = aliased_columns(
        methods_triggered_count=" + ".join(f"int({flag})" for flag in RULE_FLAGS),
        is_high_cost_outlier=f"({' OR '.join(RULE_FLAGS)}) IS TRUE",
    )
    return benchmark.select("*", *flag_columns).select("*", *summary_columns)


def provider_outliers(
    benchmark: DataFrame, rules: OutlierRules = DEFAULT_RULES
) -> DataFrame:
    """Return the provider-years flagged by at least one rule, with the supporting metrics."""
    return (
        with_outlier_flags(benchmark, rules)
        .where("is_high_cost_outlier")
        .selectExpr(
            *PROVIDER_YEAR,
            "provider_specialty",
            "provider_state",
            "peer_group_size",
            "payment_per_beneficiary",
            "specialty_median_payment_per_beneficiary",
            "percentile_rank_payment_per_beneficiary",
            "relative_cost_ratio_beneficiary",
            "robust_z_payment_per_beneficiary",
            *RULE_FLAGS,
            "methods_triggered_count",
            "is_high_cost_outlier",
            DISCLAIMER_COLUMN,
        )
    )


def outlier_changes(fact_before: DataFrame, fact_after: DataFrame) -> DataFrame:
    """Return the provider-years whose outlier flag changed between two builds. Missing rows count as unflagged."""
    snapshot_dfs = [
        fact_df.selectExpr(
            *PROVIDER_YEAR,
            f"is_high_cost_outlier AS flagged_{suffix}",
            f"payment_per_beneficiary AS payment_per_beneficiary_{suffix}",
            f"percentile_rank_payment_per_beneficiary AS percentile_rank_{suffix}",
        )
        for suffix, fact_df in (("before", fact_before), ("after", fact_after))
    ]
    return (
        full_outer_join_all(snapshot_dfs, PROVIDER_YEAR)
        .where("(flagged_before IS TRUE) != (flagged_after IS TRUE)")
        .selectExpr(
            *PROVIDER_YEAR,
            "if(flagged_after, 'flagged', 'cleared') AS change_kind",
            "payment_per_beneficiary_before",
            "payment_per_beneficiary_after",
            "percentile_rank_before",
            "percentile_rank_after",
            DISCLAIMER_COLUMN,
        )
    )

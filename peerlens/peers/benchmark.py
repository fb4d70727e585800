"""Peer group statistics and per-provider benchmarks.

A peer group consists of the providers in one specialty and year with a positive payment per beneficiary. Costs are
heavily skewed, so groups are described by medians and quantiles rather than means. These functions scan
`provider_year` more than once, so pass a materialized table.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from peerlens.functions.expressions import literal, aliased_columns
from peerlens.marts.providers import PROVIDER_YEAR
from peerlens.operators.order_statistics import robust_statistics, with_ranks

PEER_GROUP = ("provider_specialty", "source_year")
IS_PEER = "provider_specialty IS NOT NULL AND payment_per_beneficiary > 0"
MIN_PEERS = 30

BENEFICIARY_COST = "payment_per_beneficiary"
SERVICE_COST = "payment_per_service"
COST_METRICS = (BENEFICIARY_COST, SERVICE_COST)
PEER_LEVELS = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9}

# The normal distribution's 75th percentile, which puts a score based on the median absolute deviation (MAD) on the
# scale of a standard z-score (Iglewicz and Hoaglin, 1993).
ROBUST_Z_SCALE = 0.6745


def robust_z(value: str, median: str, mad: str) -> str:
    """Return SQL for the robust z-score, which is null when the MAD is zero."""
    return (
        f"if({mad} > 0, {literal(ROBUST_Z_SCALE)} * ({value} - {median}) / {mad}, NULL)"
    )


def percentile_rank(metric: str) -> str:
    """Return SQL for the fraction of other peers with a smaller value. Requires the output of `with_ranks`."""
    return f"{metric}_below / greatest(group_size - 1, 1)"


def peer_group_sizes(provider_year: DataFrame) -> DataFrame:
    """Return the `peer_group_size` of each specialty and year."""
    return (
        provider_year.where(IS_PEER)
        .groupBy(*PEER_GROUP)
        .agg(*aliased_columns(peer_group_size="count(*)"))
    )


def peer_stats(provider_year: DataFrame) -> DataFrame:
    """Compute the exact quartiles, 90th percentile and median absolute deviation per peer group and cost metric."""
    stat_names = (*PEER_LEVELS, "mad")
    stats_df = robust_statistics(
        provider_year.where(IS_PEER), PEER_GROUP, COST_METRICS, PEER_LEVELS
    )
    stack_args = ", ".join(
        f"'{metric}', group_size, {', '.join(f'{metric}_{name}' for name in stat_names)}"
        for metric in COST_METRICS
    )
    return stats_df.selectExpr(
        *PEER_GROUP,
        f"stack({len(COST_METRICS)}, {stack_args}) AS (metric, peer_group_size, {', '.join(stat_names)})",
    )


def provider_benchmark(
    provider_year: DataFrame,
    min_peers: int = MIN_PEERS,
    metrics: Sequence[str] = COST_METRICS,
) -> DataFrame:
    """Return each provider's costs with peer quantiles, percentile rank, ratio to the median and robust z-score.

    Providers in groups smaller than `min_peers` are kept, but marked unreliable and given null statistics.
    """
    passthrough_columns = (
        *PROVIDER_YEAR,
        "provider_specialty",
        "provider_state",
        *metrics,
    )
    ranked_df = with_ranks(
        provider_year.where(IS_PEER).selectExpr(*passthrough_columns),
        PEER_GROUP,
        metrics,
        PEER_LEVELS,
    )
    is_reliable = f"group_size >= {min_peers}"
    return ranked_df.selectExpr(
        *passthrough_columns,
        "group_size AS peer_group_size",
        f"{is_reliable} AS benchmark_reliable",
        *(
            f"if({is_reliable}, {sql}, NULL) AS {name}"
            for metric in metrics
            for name, sql in _peer_comparison_exprs(metric).items()
        ),
    )


def _peer_comparison_exprs(metric: str) -> dict[str, str]:
    median = f"{metric}_p50"
    # Quartile columns are published only for the metric that the outlier rules use.
    quartiles = ("p25", "p75") if metric == BENEFICIARY_COST else ()
    return {
        f"specialty_median_{metric}": median,
        **{f"specialty_{level}_{metric}": f"{metric}_{level}" for level in quartiles},
        f"specialty_iqr_{metric}": f"{metric}_p75 - {metric}_p25",
        f"specialty_p90_{metric}": f"{metric}_p90",
        f"percentile_rank_{metric}": percentile_rank(metric),
        f"relative_cost_ratio_{metric.removeprefix('payment_per_')}": f"if({median} > 0, {metric} / {median}, NULL)",
        f"robust_z_{metric}": robust_z(metric, median, f"{metric}_mad"),
    }

"""Approximate peer statistics from mergeable sketches, without sorting or shuffling the provider rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerlens.functions.expressions import literal, aliased_columns
from peerlens.functions.sketches import approx_quantiles
from peerlens.marts.providers import PROVIDER_YEAR
from peerlens.operators.combine import melt
from peerlens.peers.benchmark import (
    BENEFICIARY_COST,
    COST_METRICS,
    IS_PEER,
    MIN_PEERS,
    PEER_GROUP,
    PEER_LEVELS,
)
from peerlens.peers.outliers import DEFAULT_RULES
from peerlens.sources.scratch import materialize

# Ranks are quantized to 2 ** RANK_BITS equal steps, which adds at most 0.002 to the sketch's own error.
RANK_BITS = 9


def approx_peer_stats(provider_year: DataFrame) -> DataFrame:
    """Approximate `peer_stats` with a rank error of at most 0.001. Group sizes are exact."""
    group_keys = [*PEER_GROUP, "metric"]
    values_df = melt(
        provider_year.where(IS_PEER), PEER_GROUP, COST_METRICS, "metric", "double"
    )
    sketch = approx_quantiles("value", PEER_LEVELS.values())
    quantile_exprs = {name: f"{sketch}[{i}]" for i, name in enumerate(PEER_LEVELS)}
    quantiles_df = materialize(
        values_df.groupBy(*group_keys).agg(
            *aliased_columns(peer_group_size="count(*)", **quantile_exprs)
        )
    )
    mad_df = (
        values_df.join(quantiles_df.select(*group_keys, "p50"), group_keys)
        .groupBy(*group_keys)
        .agg(*aliased_columns(mad=f"{approx_quantiles('abs(value - p50)', [0.5])}[0]"))
    )
    return quantiles_df.join(mad_df, group_keys)


def approx_provider_ranks(
    provider_year: DataFrame, min_peers: int = MIN_PEERS
) -> DataFrame:
    """Estimate cost percentile ranks in reliable peer groups to within 0.005, as a quick screen for the top decile.

    Each group is summarized by cut points at evenly spaced quantiles. A provider's rank is the fraction of cut points
    strictly below its cost, so ties get their minimum rank, as they do in the exact calculation.
    """
    num_steps = 2**RANK_BITS
    peers_df = provider_year.where(IS_PEER).select(
        *PROVIDER_YEAR, "provider_specialty", BENEFICIARY_COST
    )
    cut_points = approx_quantiles(
        BENEFICIARY_COST, (step / num_steps for step in range(1, num_steps))
    )
    groups_df = peers_df.groupBy(*PEER_GROUP).agg(
        *aliased_columns(peer_group_size="count(*)", cuts=cut_points)
    )
    ranked_df = peers_df.join(
        materialize(groups_df.where(f"peer_group_size >= {min_peers}")),
        list(PEER_GROUP),
    )
    ranked_df = ranked_df.selectExpr("*", "0 AS below")
    for stride in (2**bit for bit in reversed(range(RANK_BITS))):
        binary_search_step = (
            f"below + if(cuts[below + {stride - 1}] < {BENEFICIARY_COST}, {stride}, 0)"
        )
        ranked_df = ranked_df.withColumn("below", F.expr(binary_search_step))
    return ranked_df.selectExpr(
        *PROVIDER_YEAR,
        "provider_specialty",
        "peer_group_size",
        BENEFICIARY_COST,
        f"below / {num_steps} AS approx_percentile_rank",
        f"below / {num_steps} >= {literal(DEFAULT_RULES.percentile_rank)} AS is_top_tenth",
    )

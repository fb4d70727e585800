"""Iterative outlier removal using the robust z-score rule.

Extreme providers inflate their group's spread and mask less extreme ones. Each iteration removes every provider above
the cutoff and recomputes the statistics, until no provider is removed, the MAD is 0 or too few peers remain.
"""

from functools import partial
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from peerlens.functions.expressions import literal, aliased_columns
from peerlens.marts.providers import PROVIDER_YEAR
from peerlens.operators.combine import union_all
from peerlens.operators.hot_groups import apply_by_group_size
from peerlens.operators.order_statistics import MEDIAN
from peerlens.operators.ordered_values import (
    build_value_ordering,
    read_quantiles_and_mad,
)
from peerlens.peers.benchmark import (
    BENEFICIARY_COST,
    IS_PEER,
    MIN_PEERS,
    PEER_GROUP,
    ROBUST_Z_SCALE,
    robust_z,
)
from peerlens.peers.outliers import DEFAULT_RULES, DISCLAIMER_COLUMN
from peerlens.sources.scratch import materialize

MEMBER_COLUMNS = (*PROVIDER_YEAR, "provider_specialty", BENEFICIARY_COST)
REMOVAL_SCHEMA = (
    "rendering_npi string, source_year int, provider_specialty string, payment_per_beneficiary double, "
    "removal_round int, remaining_peers bigint, peer_median double, robust_z double"
)


def iterated_peer_outliers(
    provider_year: DataFrame,
    cutoff: float = DEFAULT_RULES.robust_z,
    min_peers: int = MIN_PEERS,
) -> DataFrame:
    """Return each removed provider-year with its removal round and that round's group size, median and z-score."""
    removed_df = apply_by_group_size(
        provider_year.where(IS_PEER).selectExpr(*MEMBER_COLUMNS),
        PEER_GROUP,
        ordinary=partial(
            _remove_outliers_per_group, cutoff=cutoff, min_peers=min_peers
        ),
        hot=partial(_remove_outliers_distributed, cutoff=cutoff, min_peers=min_peers),
    )
    return removed_df.selectExpr("*", DISCLAIMER_COLUMN)


def _remove_outliers_per_group(
    members: DataFrame, cutoff: float, min_peers: int
) -> DataFrame:
    """Run all iterations for each bounded-size group in one task, so the job needs only one shuffle."""

    def find_group_outliers(group_pdf: pd.DataFrame) -> pd.DataFrame:
        group_pdf = group_pdf.sort_values(BENEFICIARY_COST)
        costs = group_pdf[BENEFICIARY_COST].to_numpy()
        removal_rounds, peer_counts, medians, z_scores = (
            np.zeros(len(costs), dtype) for dtype in ("int32", "int64", float, float)
        )
        num_remaining = len(costs)
        for iteration in count(1):
            if num_remaining < min_peers:
                break
            median = np.median(costs[:num_remaining])
            mad = np.median(np.abs(costs[:num_remaining] - median))
            if not mad > 0:
                break
            z_scores[:num_remaining] = (
                ROBUST_Z_SCALE * (costs[:num_remaining] - median) / mad
            )
            outlier_idx = np.flatnonzero(z_scores[:num_remaining] > cutoff)
            if not outlier_idx.size:
                break
            (
                removal_rounds[outlier_idx],
                peer_counts[outlier_idx],
                medians[outlier_idx],
            ) = (iteration, num_remaining, median)
            num_remaining -= outlier_idx.size
        scored_pdf = group_pdf.assign(
            removal_round=removal_rounds,
            remaining_peers=peer_counts,
            peer_median=medians,
            robust_z=z_scores,
        )
        return scored_pdf[removal_rounds > 0]

    return members.groupBy(*PEER_GROUP).applyInPandas(
        find_group_outliers, REMOVAL_SCHEMA
    )


def _remove_outliers_distributed(
    members: DataFrame, cutoff: float, min_peers: int
) -> DataFrame:
    """Run the iterations for hot groups using a single distributed sort.

    Only the highest-cost providers are removed, so the remaining rows are always a prefix of the sort order. Each
    iteration computes its statistics from that prefix and passes on only the new size of each active group.
    """
    keys = list(PEER_GROUP)
    ordering_df = build_value_ordering(
        members.selectExpr(*keys, f"{BENEFICIARY_COST} AS value"), keys
    )
    remaining_df = ordering_df.where(f"total_ties >= {min_peers}")
    iteration_dfs = []
    for iteration in count(1):
        stats_df = materialize(read_quantiles_and_mad(remaining_df, keys, MEDIAN))
        is_outlier = f"running_ties <= total_ties AND {robust_z('value', 'p50', 'mad')} > {literal(cutoff)}"
        removed_df = (
            ordering_df.drop("total_ties").join(stats_df, keys).where(is_outlier)
        )
        thresholds_df = materialize(
            removed_df.groupBy(*stats_df.columns).agg(
                *aliased_columns(
                    ceiling="min(value)", n_left="min(running_ties - ties)"
                )
            )
        )
        iteration_dfs.append(
            thresholds_df.selectExpr(
                *keys,
                f"struct({iteration} AS number, ceiling, total_ties, p50, mad) AS pass",
            )
        )
        active_groups_df = thresholds_df.where(f"n_left >= {min_peers}").selectExpr(
            *keys, "n_left AS total_ties"
        )
        if active_groups_df.isEmpty():
            break
        remaining_df = ordering_df.drop("total_ties").join(active_groups_df, keys)
    history_df = materialize(
        union_all(iteration_dfs)
        .groupBy(*keys)
        .agg(*aliased_columns(passes="sort_array(collect_list(pass))"))
    )
    return (
        members.join(history_df, keys)
        .selectExpr(
            "*",
            f"inline(slice(filter(passes, pass -> {BENEFICIARY_COST} >= pass.ceiling), 1, 1))",
        )
        .selectExpr(
            *MEMBER_COLUMNS,
            "number AS removal_round",
            "total_ties AS remaining_peers",
            "p50 AS peer_median",
            f"{robust_z(BENEFICIARY_COST, 'p50', 'mad')} AS robust_z",
        )
    )

"""Streaming queries that maintain the provider totals and outlier tables.

The running totals are a standard streaming aggregation backed by Spark's checkpointed state. Late-arriving lines must
always be counted, so there is no watermark. Each micro-batch emits the updated totals of the provider-years it changed,
and writing them is idempotent, so replaying a batch after a restart is safe.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from peerlens.functions.expressions import is_in, aliased_columns
from peerlens.marts.lines import service_lines
from peerlens.marts.providers import PROVIDER_BUCKET, PROVIDER_YEAR, RATIOS, TOTALS
from peerlens.peers.benchmark import BENEFICIARY_COST, PEER_GROUP, provider_benchmark
from peerlens.peers.outliers import provider_outliers
from peerlens.sources.committed_table import CommittedTable
from peerlens.sources.scratch import materialize
from peerlens.streaming.runner import start_foreach_batch

PEER_TOTALS = ("provider_total_beneficiaries", "provider_total_payment")


def totals_table(spark: SparkSession, path: str) -> CommittedTable:
    """Open a provider-year table, partitioned by year and `provider_bucket`."""
    return CommittedTable(spark, path, ["source_year", "provider_bucket"])


def outliers_table(spark: SparkSession, path: str) -> CommittedTable:
    """Open the outlier table, partitioned by year."""
    return CommittedTable(spark, path, ["source_year"])


def total_continuously(
    raw: DataFrame, totals: CommittedTable, every: str | None = None
) -> StreamingQuery:
    """Start a stream that upserts provider-year totals, exact distinct procedure counts and unit costs to `totals`."""
    aggregations = aliased_columns(
        distinct_hcpcs_codes="bigint(size(collect_set(hcpcs_code)))", **TOTALS
    )
    totals_df = (
        service_lines(raw)
        .groupBy(*PROVIDER_YEAR)
        .agg(*aggregations)
        .select("*", *aliased_columns(**RATIOS))
    )
    upsert = partial(totals.upsert, key=PROVIDER_YEAR)
    return start_foreach_batch(
        totals_df.selectExpr("*", PROVIDER_BUCKET), upsert, totals.path, every, "update"
    )


def flag_continuously(
    raw: DataFrame, outliers: CommittedTable, every: str | None = None
) -> StreamingQuery:
    """Start a stream that keeps `outliers` up to date with all service lines received so far."""
    aggregations = aliased_columns(
        specialties="collect_set(provider_specialty)",
        provider_state="min(provider_state)",
        **{name: TOTALS[name] for name in PEER_TOTALS},
    )
    totals_df = service_lines(raw).groupBy(*PROVIDER_YEAR).agg(*aggregations)
    costs_df = totals_df.selectExpr(
        "*",
        "array_min(specialties) AS provider_specialty",
        f"{RATIOS[BENEFICIARY_COST]} AS {BENEFICIARY_COST}",
        PROVIDER_BUCKET,
    )
    return start_foreach_batch(
        costs_df,
        partial(_update_outlier_flags, outliers),
        outliers.path,
        every,
        "update",
    )


def _update_outlier_flags(outliers: CommittedTable, changed: DataFrame) -> None:
    """Write the costs of the changed provider-years and recompute outliers for the affected peer groups.

    A new line can change a provider's specialty, so every specialty a provider-year has had is recomputed.
    """
    changed = materialize(changed)
    costs_table = totals_table(outliers.spark, f"{outliers.path}/_peer_costs")
    costs_table.replace(
        changed.drop("specialties"), changed.select(*PROVIDER_YEAR, "provider_bucket")
    )
    groups = materialize(
        changed.selectExpr(
            "explode(specialties) AS provider_specialty", "source_year"
        ).distinct()
    )
    years = [year for (year,) in groups.select("source_year").distinct().collect()]
    peers = materialize(
        costs_table.read()
        .where(is_in("source_year", years))
        .join(groups, list(PEER_GROUP), "left_semi")
    )
    outliers.replace(
        provider_outliers(provider_benchmark(peers, metrics=[BENEFICIARY_COST])), groups
    )

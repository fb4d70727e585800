"""Peer benchmark and outlier queries on a directory of input tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from peerlens.ingest.loader import preview_load
from peerlens.peers import (
    approximate,
    benchmark,
    case_mix,
    history,
    iterated,
    outliers,
    spending,
)
from peerlens.plans.derived import BenchmarkedTables, MaterializedTotals
from peerlens.plans.warehouse import build_analytical, create_scratch_warehouse
from peerlens.session import WIDE_ROW_SETTINGS, run_concurrently, using_settings
from peerlens.sources.inputs import read_input


def peer_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact quantiles and median absolute deviation of cost for each specialty and year."""
    return benchmark.peer_stats(
        MaterializedTotals(spark, data_dir, benchmark.COST_METRICS).provider_year
    )


def provider_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark each provider's cost per beneficiary and per service against its peers."""
    return benchmark.provider_benchmark(
        MaterializedTotals(spark, data_dir, benchmark.COST_METRICS).provider_year
    )


def provider_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return provider-years whose payment per beneficiary is high by percentile rank, IQR fence or robust z-score."""
    return BenchmarkedTables(spark, data_dir).provider_outliers


def outlier_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every flagged provider-year with its flag history, using a scratch warehouse's bucketed tables."""
    warehouse = create_scratch_warehouse(spark)
    table_names = ("provider_year", "provider_benchmark")
    build_analytical(
        warehouse, read_input(spark, data_dir, "raw_service_lines"), table_names
    )
    return history.outlier_history(*map(warehouse.read, table_names))


def spending_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each provider's and state's spending difference from its peers into price, intensity and mix."""
    tables = MaterializedTotals(spark, data_dir)
    return spending.spending_drivers(tables.service_lines, tables.provider_year)


def iterated_peer_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find high-cost providers by robust z-score, including those masked by more extreme peers."""
    return iterated.iterated_peer_outliers(
        MaterializedTotals(spark, data_dir).provider_year
    )


def case_mix_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each provider-year's practice pattern anomaly score along with the three cost rule flags."""
    tables = BenchmarkedTables(
        spark, data_dir, ["services_per_beneficiary", "payment_per_service"]
    )
    return case_mix.case_mix_anomalies(
        tables.service_lines, tables.provider_year, tables.provider_outliers
    )


def approx_peer_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate peer quantiles and median absolute deviation."""
    return approximate.approx_peer_stats(
        MaterializedTotals(spark, data_dir, benchmark.COST_METRICS).provider_year
    )


def approx_provider_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each provider's cost percentile rank among its peers."""
    return approximate.approx_provider_ranks(
        MaterializedTotals(spark, data_dir).provider_year
    )

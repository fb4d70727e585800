"""Warehouse storage and the jobs that rebuild its cleaned and analytical layers.

Each layer is derived entirely from the previous one, so the jobs are idempotent and safe to rerun after a failure.
"""

import logging
from collections.abc import Collection, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from peerlens.ingest.loader import create_if_absent, raw_table
from peerlens.ingest.manifest import manifest_table
from peerlens.marts.lines import cleaned_schema, provider_service_latest, service_lines
from peerlens.marts.procedures import procedure_specialty_mix, procedure_year
from peerlens.marts.providers import PROVIDER_YEAR, provider_year
from peerlens.marts.segments import specialty_year, state_year
from peerlens.peers.benchmark import provider_benchmark
from peerlens.peers.outliers import provider_outliers
from peerlens.session import WIDE_ROW_SETTINGS, run_concurrently, using_settings
from peerlens.sources.committed_table import CommittedTable
from peerlens.sources.inputs import read_input
from peerlens.sources.layouts import BucketLayout, RangeLayout
from peerlens.sources.scratch import create_scratch_dir, scratch_scope
from peerlens.sources.table_store import TableStore, row_counts

log = logging.getLogger(__name__)

CLEANED = "service_lines"
LATEST_LINES = "latest_lines"

# These tables have one or two rows per provider-year, and are joined and windowed by provider.
BUCKETED_TABLES = (
    *("provider_year", "provider_benchmark", "provider_outliers"),
    *("payment_forecasts", "high_cost_scores", "model_predictions"),
)
BUCKETS_SETTING = "spark.peerlens.providerBuckets"

# Builders for the analytical tables, grouped by upstream table.
BUILDERS_BY_SOURCE = {
    CLEANED: {"provider_year": provider_year, "procedure_year": procedure_year},
    LATEST_LINES: {
        "provider_service_latest": provider_service_latest,
        "procedure_specialty_mix": procedure_specialty_mix,
    },
    "provider_year": {
        "provider_benchmark": provider_benchmark,
        "specialty_year": specialty_year,
        "state_year": state_year,
    },
    "provider_benchmark": {"provider_outliers": provider_outliers},
}
ANALYTICAL_TABLES = tuple(
    name for tables in BUILDERS_BY_SOURCE.values() for name in tables
)


class Warehouse(TableStore):
    """Table store for the incrementally loaded raw table, its file manifest and the tables derived from them.

    `spark.peerlens.providerBuckets` sets the provider tables' bucket count, defaulting to the shuffle partition count.
    """

    @property
    def raw(self) -> CommittedTable:
        return raw_table(self.spark, self.path("raw_service_lines"))

    @property
    def manifest(self) -> CommittedTable:
        return manifest_table(self.spark, self.path("file_manifest"))

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        if name == CLEANED and schema is None:
            schema = cleaned_schema(self.spark)
        return super().read(name, schema)

    def write(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        layout: BucketLayout | RangeLayout | None = None,
    ) -> DataFrame:
        if name in BUCKETED_TABLES and layout is None:
            num_buckets = self.spark.conf.get(
                BUCKETS_SETTING, self.spark.conf.get("spark.sql.shuffle.partitions")
            )
            layout = BucketLayout("rendering_npi", PROVIDER_YEAR, int(num_buckets))
        return super().write(name, df, partition_by, layout)


def create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse that lasts for the lifetime of the Spark application."""
    return Warehouse(spark, create_scratch_dir(spark))


def create_warehouse_with_raw_copy(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a scratch warehouse seeded with a copy of the input raw table. The input is never modified."""
    warehouse = create_scratch_warehouse(spark)
    create_if_absent(warehouse.raw, read_input(spark, data_dir, "raw_service_lines"))
    return warehouse


def build_cleaned(warehouse: Warehouse, raw: DataFrame | None = None) -> DataFrame:
    """Rebuild the cleaned table, partitioned by year, from `raw` or the warehouse's raw table, and return it.

    Logs the row count and years, and raises `RuntimeError` if the row count differs from the raw table's.
    """
    raw = warehouse.raw.read() if raw is None else raw
    with using_settings(warehouse.spark, WIDE_ROW_SETTINGS):
        lines = warehouse.write(
            CLEANED, service_lines(raw), partition_by=["source_year"]
        )
    year_counts, raw_count = run_concurrently(
        warehouse.spark, [lines.groupBy("source_year").count().collect, raw.count]
    )
    cleaned_count = sum(count for _, count in year_counts)
    log.info(
        "%s: %d rows, years %s",
        CLEANED,
        cleaned_count,
        sorted(year for year, _ in year_counts),
    )
    if cleaned_count != raw_count:
        raise RuntimeError(
            f"{CLEANED} has {cleaned_count} rows, but the raw table has {raw_count}"
        )
    return lines


def build_analytical(
    warehouse: Warehouse,
    raw: DataFrame | None = None,
    tables: Collection[str] = ANALYTICAL_TABLES,
) -> DataFrame:
    """Rebuild the analytical tables from the stored cleaned table, and return their written row counts per year.

    If `raw` is given, it is used as the source instead, and each scan cleans only the columns it needs.
    Each table reads its upstream table from storage, and tables with the same source are built concurrently.
    If `tables` is a subset, it must include its upstream dependencies.
    """

    def build_table(
        source: str, source_df: DataFrame, name: str
    ) -> dict[str, DataFrame]:
        written = {
            name: warehouse.write(name, BUILDERS_BY_SOURCE[source][name](source_df))
        }
        return written | build_downstream(written)

    def build_downstream(sources: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        jobs = [
            partial(build_table, source, source_df, name)
            for source, source_df in sources.items()
            for name in BUILDERS_BY_SOURCE.get(source, ())
            if name in tables
        ]
        return {
            name: df
            for result in run_concurrently(warehouse.spark, jobs)
            for name, df in result.items()
        }

    if raw is None:
        lines = warehouse[CLEANED]
        latest_year = max(
            map(int, warehouse.partition_values(CLEANED, "source_year")), default=0
        )
        sources = {
            CLEANED: lines,
            LATEST_LINES: lines.where(f"source_year = {latest_year}"),
        }
    else:
        sources = dict.fromkeys([CLEANED, LATEST_LINES], service_lines(raw))
    with scratch_scope():
        return row_counts(build_downstream(sources), by=["source_year"])

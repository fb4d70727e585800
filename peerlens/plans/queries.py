"""Warehouse builds that run on a directory of input tables. Each writes to its own scratch warehouse."""

from pyspark.sql import DataFrame, SparkSession
from peerlens.ingest.loader import load
from peerlens.ml.specs import DEFAULT_BOOSTING_PARAMS, BoostingParams
from peerlens.plans.incremental import update_provider_year
from peerlens.plans.warehouse import (
    build_analytical,
    create_scratch_warehouse,
    create_warehouse_with_raw_copy,
)
from peerlens.sources.inputs import read_input
from peerlens.sources.scratch import create_scratch_dir
from peerlens.sources.table_store import TableStore


def build_gold_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the eight analytical tables, and return their row counts per year."""
    return build_analytical(
        create_scratch_warehouse(spark),
        read_input(spark, data_dir, "raw_service_lines"),
    )

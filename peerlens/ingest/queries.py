"""Ingestion jobs that run on a folder of input tables. Each writes to its own scratch warehouse."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from peerlens.ingest import loader, manifest, years
from peerlens.plans.warehouse import (
    create_scratch_warehouse,
    create_warehouse_with_raw_copy,
)
from peerlens.sources.inputs import read_input

REQUESTED_YEARS = (2016, 2017, 2020, 2021, 2022, 2023, 2024)

"""Readers for the input tables, each stored as a `<table>.parquet` file or directory under the data directory."""

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from peerlens.functions.expressions import Scalar, literal
from peerlens.sources import filesystem
from peerlens.sources.schemas import INPUT_SCHEMAS


def read_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table using its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[table]).parquet(
        f"{data_dir}/{table}.parquet"
    )


def stream_input(
    spark: SparkSession, data_dir: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a file stream using its declared schema."""
    reader = spark.readStream.schema(INPUT_SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    path = f"{data_dir}/{table}.parquet"
    # The file stream source requires a directory or glob, so pass a single file as a glob that matches only that file.
    return reader.parquet(
        path
        if filesystem.is_directory(spark, path)
        else f"{data_dir}/{{{table}.parquet}}"
    )


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence[Scalar]], schema: str
) -> DataFrame:
    """Create a small DataFrame of parameters or summary values from SQL literals, avoiding Python workers."""
    structs_sql = ", ".join(
        f"CAST(struct({', '.join(map(literal, row))}) AS struct<{schema}>)"
        for row in rows
    )
    return spark.sql(
        f"SELECT inline(CAST(array({structs_sql}) AS array<struct<{schema}>>))"
    )


def create_local_df(
    spark: SparkSession, rows: Iterable[Mapping | Sequence], schema: str
) -> DataFrame:
    """Like `create_literal_df`, but for data too large to inline, such as one row per file. Rows may be mappings."""
    spark_schema = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, Mapping) else dict(zip(spark_schema.names, row))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )

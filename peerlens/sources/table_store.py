"""A directory of named Parquet tables, each fully overwritten on write."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from peerlens.functions.expressions import aliased_columns
from peerlens.operators.combine import union_with_label
from peerlens.sources import filesystem
from peerlens.sources.layouts import (
    BucketLayout,
    RangeLayout,
    is_bucketed,
    read_bucketed,
)


@dataclass(frozen=True)
class TableStore:
    """Tables stored at `<root>/<name>`, readable by any Parquet tool. Use `store[name]` to read a table.

    If `database` is set, bucketed tables are also registered by name in the session catalog.
    """

    spark: SparkSession
    root: str
    database: str | None = None

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def __contains__(self, name: str) -> bool:
        """Return whether the table's last write completed successfully."""
        return filesystem.exists(self.spark, f"{self.path(name)}/_SUCCESS")

    def __getitem__(self, name: str) -> DataFrame:
        return self.read(name)

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Read a fully written table. Pass `schema` to preserve the column order of a partitioned table."""
        if name not in self:
            raise KeyError(
                f"{self.path(name)} is missing or incomplete; run the job that writes it"
            )
        if is_bucketed(self.spark, self.path(name)):
            return read_bucketed(self.spark, self.path(name))
        if schema is None:
            return self.spark.read.parquet(self.path(name))
        return (
            self.spark.read.schema(schema)
            .parquet(self.path(name))
            .selectExpr(*schema.names)
        )

    def write(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        layout: BucketLayout | RangeLayout | None = None,
    ) -> DataFrame:
        """Overwrite a table, including all partitions, and read it back. Pass `partition_by` or `layout`, not both.

        Refuses to overwrite a directory containing non-table files, in case `root` is misconfigured.
        """
        allowed_prefixes = (
            "part-",
            "_",
            ".",
            *(f"{column}=" for column in partition_by),
        )
        if not all(
            entry.startswith(allowed_prefixes)
            for entry in filesystem.list_names(self.spark, self.path(name))
        ):
            raise FileExistsError(
                f"{self.path(name)} holds files that do not belong to a table"
            )
        if isinstance(layout, BucketLayout):
            if self.database:
                self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database}")
            return layout.write(
                df, self.path(name), self.database and f"{self.database}.{name}"
            )
        if isinstance(layout, RangeLayout):
            layout.write(df, self.path(name))
        else:
            writer = df.write.mode("overwrite").option(
                "partitionOverwriteMode", "static"
            )
            writer.partitionBy(*partition_by).parquet(self.path(name))
        return self.read(name, df.schema)

    def partition_values(self, name: str, column: str) -> list[str]:
        """Return the values of a table's first partition column from its directory names, without scanning data."""
        entries = (
            entry.partition("=")
            for entry in filesystem.list_names(self.spark, self.path(name))
        )
        return [value for prefix, _, value in entries if prefix == column]

    def names(self) -> list[str]:
        return sorted(
            name
            for name in filesystem.list_names(self.spark, self.root)
            if name in self
        )

    def register_views(self) -> None:
        """Register each table as a temporary view of the same name, for use in `spark.sql`."""
        for name in self.names():
            self[name].createOrReplaceTempView(name)


def row_counts(tables: Mapping[str, DataFrame], by: Sequence[str] = ()) -> DataFrame:
    """Return `row_count` grouped by `table_name` and the `by` columns. Without `by`, an empty table has a count of 0."""
    agg_exprs = aliased_columns(row_count="count(*)")
    return union_with_label(
        "table_name",
        {name: df.groupBy(*by).agg(*agg_exprs) for name, df in tables.items()},
    )

"""Physical table layouts: bucketing to avoid shuffles, and range partitioning for data skipping."""

import json
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from peerlens.sources import filesystem

BUCKETS_FILE = "_buckets.json"


@dataclass(frozen=True)
class BucketLayout:
    """A layout with `count` hash buckets on `key`, each stored as one file sorted by `order`.

    Joins, aggregations and windows on the key need no shuffle. Each bucket is read by a single task, so this only suits
    tables with few rows per key. Spark gets the bucket spec from its catalog; the spec is also saved in a sidecar file
    so that any later session can re-register the table.
    """

    key: str
    order: Sequence[str]
    count: int

    def write(
        self, df: DataFrame, path: str, catalog_name: str | None = None
    ) -> DataFrame:
        """Overwrite the table at `path` and return it. It stays in the catalog only if `catalog_name` is given."""
        writer = (
            df.repartition(self.count, self.key)
            .write.bucketBy(self.count, self.key)
            .sortBy(*self.order)
        )
        with _external_table_name(df.sparkSession, catalog_name) as name:
            writer.saveAsTable(name, "parquet", "overwrite", path=path)
            stored_df = df.sparkSession.table(name)
        spec_json = json.dumps({**asdict(self), "schema": stored_df.schema.toDDL()})
        filesystem.write_text_atomically(
            df.sparkSession, f"{path}/{BUCKETS_FILE}", spec_json
        )
        return stored_df


@dataclass(frozen=True)
class RangeLayout:
    """A layout range-partitioned and sorted by `order`, so filters on those columns can skip files and row groups.

    The `searched` columns get Bloom filters, which enable data skipping for point lookups.
    """

    order: Sequence[str]
    searched: Sequence[str] = ()
    rows_per_group: int = 250_000

    def write(self, df: DataFrame, path: str) -> None:
        options = {
            "parquet.block.row.count.limit": self.rows_per_group,
            "parquet.bloom.filter.adaptive.enabled": True,
            "parquet.bloom.filter.candidates.number": 10,
            **{
                f"parquet.bloom.filter.enabled#{column}": True
                for column in self.searched
            },
            # Parquet omits Bloom filters for fully dictionary-encoded columns, and dictionaries cost much more to read.
            **{
                f"parquet.enable.dictionary#{column}": False for column in self.searched
            },
        }
        sorted_df = df.repartitionByRange(*self.order).sortWithinPartitions(*self.order)
        sorted_df.write.options(**options).parquet(path, "overwrite")


def is_bucketed(spark: SparkSession, path: str) -> bool:
    return filesystem.exists(spark, f"{path}/{BUCKETS_FILE}")


def read_bucketed(spark: SparkSession, path: str) -> DataFrame:
    """Read a table written by `BucketLayout.write` in any session, restoring its bucket spec."""
    spec = json.loads(filesystem.read_text(spark, f"{path}/{BUCKETS_FILE}"))
    location = (
        filesystem.qualified(spark, path).replace("\\", "\\\\").replace("'", "\\'")
    )
    with _external_table_name(spark) as name:
        spark.sql(f"""
            CREATE TABLE {name} ({spec["schema"]}) USING parquet
            CLUSTERED BY ({spec["key"]}) SORTED BY ({", ".join(spec["order"])}) INTO {spec["count"]} BUCKETS
            LOCATION '{location}'""")
        return spark.table(name)


@contextmanager
def _external_table_name(
    spark: SparkSession, lasting_name: str | None = None
) -> Iterator[str]:
    """Yield an external table name. Without `lasting_name`, the table is dropped on exit but its files are kept."""
    name = lasting_name or f"peerlens_{uuid.uuid4().hex}"
    if (
        lasting_name
        and spark.catalog.tableExists(name)
        and spark.catalog.getTable(name).tableType != "EXTERNAL"
    ):
        raise FileExistsError(
            f"{name} is a managed table, whose files would be deleted if it were replaced"
        )
    try:
        yield name
    finally:
        if not lasting_name:
            spark.sql(f"DROP TABLE IF EXISTS {name}")

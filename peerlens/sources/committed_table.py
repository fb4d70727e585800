"""A partitioned Parquet table with atomic partition replacement.

An in-place overwrite cannot empty a partition, and loses rows if the job fails midway. Instead, each write goes to a
new directory, and a commit marker written last lists the active partition directories:

    <path>/rows/write=<id>/<column>=<value>/    standard partitioned Parquet
    <path>/commits/7.json                       the latest commit marker: schema, folders and writer metadata

Reads scan the listed directories directly, so filters on the partition columns get normal partition pruning.
"""

import json
import uuid
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from peerlens.functions.expressions import is_tuple_in
from peerlens.operators.combine import join_null_safe
from peerlens.session import WIDE_ROW_SETTINGS, using_settings
from peerlens.sources import filesystem
from peerlens.sources.inputs import create_local_df
from peerlens.sources.scratch import materialize


@dataclass(frozen=True)
class Commit:
    """What a marker says. A table that does not exist yet is at the default, with the number -1."""

    number: int = -1
    schema: str = ""
    folders: Sequence[str] = ()
    notes: Mapping[str, object] = field(default_factory=dict)


@dataclass(frozen=True)
class CommittedTable:
    """A table at `path` with atomic commits. The `partition_by` columns must be non-null integers."""

    spark: SparkSession
    path: str
    partition_by: Sequence[str] = ()

    def last_commit(self) -> Commit:
        markers = (
            name.partition(".")
            for name in filesystem.list_names(self.spark, f"{self.path}/commits")
        )
        latest = max(
            (int(number) for number, _, extension in markers if extension == "json"),
            default=None,
        )
        if latest is None:
            return Commit()
        return Commit(
            latest,
            **json.loads(
                filesystem.read_text(self.spark, f"{self.path}/commits/{latest}.json")
            ),
        )

    def exists(self) -> bool:
        return self.last_commit().number >= 0

    def read(self) -> DataFrame:
        commit = self.last_commit()
        root = f"{self.path}/rows"
        if commit.number < 0:
            raise FileNotFoundError(f"nothing has been committed to {self.path}")
        if not commit.folders:
            return create_local_df(self.spark, [], commit.schema)
        schema = StructType.fromDDL(commit.schema)
        reader = self.spark.read.schema(
            StructType([*schema]).add("write", "string")
        ).option("basePath", root)
        # Cap listing parallelism; by default Spark would launch one task per directory.
        parallelism = str(self.spark.sparkContext.defaultParallelism)
        with using_settings(
            self.spark,
            {"spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism},
        ):
            return reader.parquet(
                *(f"{root}/{folder}" for folder in commit.folders)
            ).selectExpr(*schema.names)

    def write(self, df: DataFrame) -> str:
        """Stage `df` in a new directory and return its name. The rows are not visible to readers until committed."""
        folder = f"write={uuid.uuid4().hex}"
        with using_settings(df.sparkSession, WIDE_ROW_SETTINGS):
            df.write.partitionBy(*self.partition_by).parquet(
                f"{self.path}/rows/{folder}"
            )
        return folder

    def commit(
        self,
        base_commit: Commit,
        schema: str,
        folders: Iterable[str],
        notes: Mapping | None = None,
    ) -> None:
        """Commit `folders` as the full table contents. Fails if another writer has committed since `base_commit`."""
        marker = json.dumps(
            {"schema": schema, "folders": sorted(folders), "notes": notes or {}}
        )
        filesystem.write_text_atomically(
            self.spark, f"{self.path}/commits/{base_commit.number + 1}.json", marker
        )

    def overwrite(self, df: DataFrame, notes: Mapping | None = None) -> None:
        """Overwrite the entire table with `df`."""
        self.commit(
            self.last_commit(), df.schema.toDDL(), self._write_partitions(df), notes
        )

    def replace(
        self, df: DataFrame, keys: DataFrame, notes: Mapping | None = None
    ) -> None:
        """Replace the rows matching `keys` with `df`, rewriting only the affected partitions.

        `keys` is evaluated twice, must include the partition columns, and must cover every row of `df`.
        """
        base_commit = self.last_commit()
        if base_commit.number < 0:
            self.overwrite(df, notes)
        elif affected := (
            partitions_df := keys.select(*self.partition_by).distinct()
        ).collect():
            partition_filter = is_tuple_in(
                self.partition_by, affected, partitions_df.schema.simpleString()
            )
            retained_df = join_null_safe(
                self.read().where(partition_filter), keys, keys.columns, "left_anti"
            )
            affected_dirs = {
                "/".join(
                    f"{column}={value}" for column, value in zip(self.partition_by, row)
                )
                for row in affected
            }
            unchanged_dirs = [
                folder
                for folder in base_commit.folders
                if folder.partition("/")[2] not in affected_dirs
            ]
            self.commit(
                base_commit,
                base_commit.schema,
                unchanged_dirs + self._write_partitions(retained_df.unionByName(df)),
                notes,
            )

    def upsert(self, df: DataFrame, key: Sequence[str]) -> None:
        """Upsert `df` on `key`. The key must determine each row's partition."""
        if not self.exists():
            self.overwrite(df)
        else:
            df = materialize(df)
            self.replace(df, df.select(*dict.fromkeys([*key, *self.partition_by])))

    def unused_folders(self) -> list[str]:
        """List partition directories of superseded, rejected or incomplete writes. They are never read or deleted."""
        active_dirs = set(self.last_commit().folders)
        depth = max((folder.count("/") for folder in active_dirs), default=0)
        return [
            f"{self.path}/rows/{folder}"
            for folder in self._folders("write=*", depth)
            if folder not in active_dirs
        ]

    def _write_partitions(self, df: DataFrame) -> list[str]:
        rebalanced_df = (
            df.hint("rebalance", *self.partition_by) if self.partition_by else df
        )
        return self._folders(self.write(rebalanced_df), len(self.partition_by))

    def _folders(self, write_pattern: str, depth: int) -> list[str]:
        pattern = "/".join(
            [write_pattern, *(f"{column}=*" for column in self.partition_by[:depth])]
        )
        return filesystem.matching(self.spark, f"{self.path}/rows", pattern)

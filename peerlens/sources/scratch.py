"""Intermediate tables stored in the shared checkpoint directory, so they survive executor loss."""

import tempfile
import threading
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from peerlens.sources import filesystem

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_setup_lock = threading.Lock()
_current_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, and set it on the SparkContext for Spark ML if none is set.

    The setting is optional only in local mode, which falls back to a temporary directory that is deleted on exit.
    """
    sc = spark.sparkContext
    with _setup_lock:
        existing_dir = sc.getCheckpointDir()
        path = spark.conf.get(CHECKPOINT_SETTING, None) or existing_dir
        if not path:
            if sc.master.partition("[")[0] != "local":
                raise RuntimeError(
                    f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
                )
            path, _ = filesystem.make_temporary_directory(spark, tempfile.gettempdir())
        if not existing_dir:
            sc.setCheckpointDir(path)
    return path


def create_scratch_dir(spark: SparkSession) -> str:
    """Create an empty checkpoint subdirectory that is deleted when its `scratch_scope` or the application exits."""
    path, cleanup = filesystem.make_temporary_directory(spark, checkpoint_dir(spark))
    if scope := _current_scope.get():
        scope.callback(cleanup)
    return path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's scratch directories on exit, to limit storage use in long-running applications."""
    with ExitStack() as scope:
        scope.callback(_current_scope.reset, _current_scope.set(scope))
        yield


def materialize(df: DataFrame) -> DataFrame:
    """Compute `df` once by writing it to a scratch table, and read it back.

    Later passes then see identical values and benefit from column pruning. Spark also gets accurate size
    statistics, so a join broadcasts the table only if it is under `spark.sql.autoBroadcastJoinThreshold`, and
    otherwise shuffles it and splits skewed partitions.
    """
    spark = df.sparkSession
    path = f"{create_scratch_dir(spark)}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)

"""DataFrame helpers and SQL expressions shared by the corpus operators."""

import string
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import copy_context
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from peerlens.functions.expressions import literal, aliased_columns
from peerlens.llm.arrays import chunks
from peerlens.session import using_settings
from peerlens.sources.scratch import materialize, scratch_scope

WORD_PATTERN = literal(r"[^\x20\x09-\x0D]+")

MAX_BROADCAST_BYTES = 16 << 20
STORE_SETTINGS = {
    # Shuffle files are not reread once a step's table is written, so delete them without waiting for GC.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    "spark.sql.parquet.compression.codec": "zstd",
}


def store(rows: DataFrame) -> DataFrame:
    """Materialize `rows` as a table in the shared checkpoint directory and clean up its shuffle files."""
    with using_settings(rows.sparkSession, STORE_SETTINGS):
        return materialize(rows)


def materialize_lookup(rows: DataFrame) -> DataFrame:
    """Materialize a lookup table, hinting a broadcast join only if its JSON size is at most `MAX_BROADCAST_BYTES`.

    Spark estimates from file size, but a compressed salted lookup is many times smaller on disk than in memory.
    """
    stored = store(rows)
    (size_bytes,) = stored.selectExpr(
        "coalesce(sum(octet_length(to_json(struct(*)))), 0)"
    ).first()
    return stored.hint("broadcast" if size_bytes <= MAX_BROADCAST_BYTES else "merge")


@contextmanager
def workspace() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Clean up tables stored inside the block on exit. Yields a `store` function for results that must outlive it."""
    outer_context = copy_context()
    with scratch_scope():
        yield partial(outer_context.run, store)


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def ascii_lower(text: str) -> str:
    """Return SQL that lowercases ASCII letters and leaves all other characters unchanged."""
    return f"translate({text}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


def fast_ascii_lower(column: str) -> str:
    """Return SQL equivalent to `ascii_lower` that uses Spark's much faster `lower` for ASCII-only values."""
    return f"if(octet_length({column}) = length({column}), lower({column}), {ascii_lower(column)})"


def row_key(*columns: str) -> str:
    """Return SQL for a 12-byte hash of `columns`, used as a row key even when ids are null or duplicated."""
    values = ", ".join(map(quoted, columns))
    return f"unhex(lpad(hex(xxhash64({values})), 16, '0') || lpad(hex(hash({values}) & 4294967295L), 8, '0'))"


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Append underscores to `name` until it does not collide with a column of `rows`."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name += "_"
    return name


def exclude_columns(columns: Iterable[str], excluded: Iterable[str]) -> list[str]:
    """Return the columns that are not in `excluded`. Matching is case-insensitive, as in Spark."""
    excluded_names = {name.lower() for name in excluded}
    return [name for name in columns if name.lower() not in excluded_names]


def compute_once(rows: DataFrame, **expressions: str) -> DataFrame:
    """Add columns that are evaluated only once per row.

    The optimizer would inline a plain projection into the filters and lambdas that use it, for example re-splitting
    a text for each of its words. A generator acts as an optimization barrier.
    """
    fields = ", ".join(f"'{name}', {sql}" for name, sql in expressions.items())
    return rows.selectExpr("*", f"inline(array(named_struct({fields})))")


def join_results(rows: DataFrame, results: DataFrame, key: str) -> DataFrame:
    """Left join `results`, which must be unique on `row_key`, to `rows` using the `key` expression as the join key.

    Unmatched rows get nulls. Result columns replace input columns of the same name. `results` must come directly
    from `store`; otherwise Spark will not split a skewed join key across tasks.
    """
    result_cols = exclude_columns(results.columns, ["row_key"])
    key_col = unique_column_name(rows, "row_key")
    keyed = rows.select(
        *map(quoted, exclude_columns(rows.columns, result_cols)),
        *aliased_columns(**{key_col: key}),
    )
    return keyed.join(
        results.withColumnRenamed("row_key", key_col), key_col, "left"
    ).drop(key_col)


def map_texts(
    rows: DataFrame,
    inputs: Sequence[str],
    function: Callable[..., Sequence[pa.Array]],
    schema: str,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Apply `function` to Arrow batches and return the `keep` columns (default: all) followed by those in `schema`.

    `function` receives one Arrow array per SQL expression in `inputs`, the first of which must be text, and returns
    one array per new column. Batches hold about 1 MB of text. New columns replace input columns of the same name.
    """
    result_schema = StructType.fromDDL(schema)
    keep_cols = exclude_columns(
        rows.columns if keep is None else keep, result_schema.names
    )
    names = [*keep_cols, *result_schema.names]
    n_inputs = len(inputs)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            yield pa.record_batch(
                [*chunk.columns[n_inputs:], *function(*chunk.columns[:n_inputs])], names
            )

    projected = rows.selectExpr(
        *(f"{sql} AS _{i}" for i, sql in enumerate([*inputs, *map(quoted, keep_cols)]))
    )
    return projected.mapInArrow(
        map_batches,
        StructType([*(rows.schema[name] for name in keep_cols), *result_schema]),
    )

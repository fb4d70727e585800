"""Union, null-safe join and unpivot helpers."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerlens.functions.expressions import literal, aliased_columns


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(label_column: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames with `union_all`, prepending a `label_column` that identifies each row's source."""
    return union_all(
        df.selectExpr(f"{literal(name)} AS {label_column}", "*")
        for name, df in dfs.items()
    )


def full_outer_join_all(dfs: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Full outer join DataFrames in a single shuffle. Each must have one row per key; `keys` may be empty."""
    if len(dfs) == 1:
        return dfs[0]
    unioned = union_all(dfs)
    value_exprs = {
        name: f"any_value({name}, true)" for name in unioned.columns if name not in keys
    }
    return unioned.groupBy(*keys).agg(*aliased_columns(**value_exprs))


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join on `keys`, treating null keys as equal. Supports inner, left, semi and anti joins."""
    aliases = {name: f"_right_{name}" for name in keys}
    condition = F.expr(
        " AND ".join(f"{name} <=> {alias}" for name, alias in aliases.items())
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def melt(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    label_column: str,
    value_type: str,
) -> DataFrame:
    """Unpivot `columns` to long format: the `keys`, the source column's name in `label_column`, and its `value`."""
    stack_args = ", ".join(
        f"'{name}', CAST({name} AS {value_type})" for name in columns
    )
    return df.selectExpr(
        *keys, f"stack({len(columns)}, {stack_args}) AS ({label_column}, value)"
    )

"""Helpers for building column expressions as SQL strings."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

Scalar = str | bool | int | float | None


def aliased_columns(**expressions: str) -> list[Column]:
    """Build aliased columns for `select` or `agg` from `name="SQL expression"` pairs."""
    return [F.expr(f"{sql} AS `{name}`") for name, sql in expressions.items()]


def literal(value: Scalar) -> str:
    """Convert a Python value to a SQL literal. Strings are hex-encoded to prevent SQL injection."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return f"string(x'{value.encode().hex()}')"
    if isinstance(value, float):
        return f"double('{float(value)!r}')"
    if isinstance(value, int):
        return str(value)
    raise TypeError(f"{value!r} is not text, a number or a boolean")


def is_in(column: str, values: Collection[Scalar]) -> str:
    """Build an IN predicate, or `false` if `values` is empty. It can be pushed down to skip files and row groups."""
    return f"{column} IN ({', '.join(map(literal, values))})" if values else "false"


def is_tuple_in(
    columns: Sequence[str], rows: Sequence[Sequence[Scalar]], struct_type: str
) -> str:
    """Build a null-safe, multi-column IN predicate over a small list of rows, casting both sides to `struct_type`."""
    struct_literals = ", ".join(
        f"CAST(struct({', '.join(map(literal, row))}) AS {struct_type})" for row in rows
    )
    return (
        f"(CAST(struct({', '.join(columns)}) AS {struct_type}) IN ({struct_literals}))"
    )


def over(keys: Sequence[str], order_by: str = "") -> str:
    """Build an OVER clause partitioned by `keys`. `order_by` is the SQL after ORDER BY, including any window frame."""
    partition_clause = f"PARTITION BY {', '.join(keys)}" if keys else ""
    return (
        f"OVER ({partition_clause} ORDER BY {order_by})"
        if order_by
        else f"OVER ({partition_clause})"
    )


def ratio_or_zero(numerator: str, denominator: str) -> str:
    """Divide two expressions, returning 0 if the denominator is 0 or either operand is null."""
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def percentage(count: str, total: str) -> str:
    """Compute 100 * count / total to two decimal places. Integer arithmetic ensures exact half-up rounding."""
    return f"((20000L * {count} + {total}) div (2L * {total})) / 100D"


def is_finite(value: str) -> str:
    """Check that a value is finite. False for infinities and NaN (which Spark sorts above infinity); nulls propagate."""
    return f"abs({value}) < double('Infinity')"

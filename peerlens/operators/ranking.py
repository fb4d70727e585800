"""Row numbering and top-N selection per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from peerlens.functions.expressions import over
from peerlens.operators.hot_groups import with_running_totals
from peerlens.sources.scratch import materialize


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    output_column: str,
) -> DataFrame:
    """Add a 1-based row number within each group, for groups of any size. `order_by` must have no ties."""
    numbered = with_running_totals(
        materialize(df).selectExpr("*", "1 AS _row"), keys, order_by, ["_row"]
    )
    return numbered.selectExpr(*df.columns, f"int(running__row) AS {output_column}")


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: str, limit: int, output_column: str
) -> DataFrame:
    """Return the top `limit` rows of each group, numbered from 1.

    Spark applies the limit in each task before the shuffle, so a hot group is never sent to one task in full.
    """
    return df.selectExpr(
        "*", f"row_number() {over(keys, order_by)} AS {output_column}"
    ).where(f"{output_column} <= {limit}")

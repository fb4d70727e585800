"""Operators for panel data: tables with one row per entity and period, possibly with gaps.

An entity has at most one row per period, so per-entity window partitions are bounded by the number of periods.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerlens.functions.expressions import aliased_columns, over


def filter_latest_period(df: DataFrame, period: str) -> DataFrame:
    """Filter to the latest period across the whole table, rather than per entity."""
    return df.where(F.col(period) == df.selectExpr(f"max({period})").scalar())


def join_panels(
    left: DataFrame, right: DataFrame, entity: str, period: str, how: str = "inner"
) -> DataFrame:
    """Inner or left join on entity and period, requiring the inputs to be partitioned by entity only.

    Spark would shuffle even bucketed tables on all equi-join keys, so periods are compared by subtraction instead.
    """
    condition = F.expr(f"{entity} = _entity AND {period} - _period = 0")
    renamed_right = right.withColumnsRenamed({entity: "_entity", period: "_period"})
    return left.join(renamed_right, condition, how).drop("_entity", "_period")


def with_previous(
    panel: DataFrame, entity: Sequence[str], period: str, columns: Mapping[str, str]
) -> DataFrame:
    """For each `new name: column`, add the column's value in the entity's previous observed period."""
    entity_window = over(entity, period)
    return panel.selectExpr(
        "*",
        *(
            f"lag({column}) {entity_window} AS {name}"
            for name, column in columns.items()
        ),
    )


def with_change(
    panel: DataFrame, entity: Sequence[str], period: str, columns: Mapping[str, str]
) -> DataFrame:
    """For each `prefix: column`, add `<prefix>_change` and `<prefix>_pct_change` (as a fraction).

    Both are relative to the entity's previous observed period, even across gaps.
    """
    change_exprs = {}
    for prefix, column in columns.items():
        previous = f"lag({column}) {over(entity, period)}"
        change_exprs[f"{prefix}_change"] = f"{column} - {previous}"
        change_exprs[f"{prefix}_pct_change"] = f"try_divide({column}, {previous}) - 1"
    return panel.select("*", *aliased_columns(**change_exprs))


def with_calendar_growth(
    panel: DataFrame, entity: Sequence[str], period: str, columns: Mapping[str, str]
) -> DataFrame:
    """For each `new name: column`, add period-over-period growth as a fraction, or null after a gap."""
    prior_period_window = over(
        entity, f"{period} RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING"
    )
    growth_exprs = {
        name: f"try_divide({column} - max({column}) {prior_period_window}, max({column}) {prior_period_window})"
        for name, column in columns.items()
    }
    return panel.select("*", *aliased_columns(**growth_exprs))


def with_share(
    panel: DataFrame, period: str, column: str, output_column: str
) -> DataFrame:
    """Add each row's share of its period's total. Intended for category totals, which have few rows per period."""
    return panel.selectExpr(
        "*", f"try_divide({column}, sum({column}) {over([period])}) AS {output_column}"
    )


def latest_non_null(column: str, period: str) -> str:
    """Return a SQL aggregate for the latest non-null value of `column`, ordered by `period`."""
    return f"max_by({column}, if({column} IS NULL, NULL, {period}))"

"""Data quality invariants for the warehouse. Violations are reported, never repaired."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from peerlens.functions.expressions import aliased_columns
from peerlens.marts.lines import LINE_KEY
from peerlens.operators.combine import union_with_label, union_all
from peerlens.peers.benchmark import MIN_PEERS


def grain_duplicates(lines: DataFrame, key: Sequence[str] = LINE_KEY) -> DataFrame:
    """Return duplicate service line keys, which are counted more than once in every total."""
    return (
        lines.groupBy(*key)
        .agg(*aliased_columns(line_count="count(*)"))
        .where("line_count > 1")
    )


def warehouse_invariants(
    raw: DataFrame,
    lines: DataFrame,
    provider_year: DataFrame,
    benchmark: DataFrame,
    outliers: DataFrame,
) -> DataFrame:
    """Return one row per rule with the number of rows checked, the violation count and a `passed` flag."""

    def count_violations(df: DataFrame, violation_condition: str) -> DataFrame:
        return df.selectExpr(
            "count(*) AS rows_checked", f"count_if({violation_condition}) AS violations"
        )

    is_small_group = f"peer_group_size < {MIN_PEERS}"
    layer_counts = union_all(
        [
            raw.selectExpr("count(*) AS raw_rows"),
            lines.selectExpr("count(*) AS typed_rows"),
        ]
    )
    rules = {
        "typed_equals_raw": layer_counts.selectExpr(
            "max(raw_rows) AS rows_checked",
            "abs(max(raw_rows) - max(typed_rows)) AS violations",
        ),
        "payment_positive": count_violations(
            provider_year, "(provider_total_payment > 0) IS NOT TRUE"
        ),
        "small_groups_unreliable": count_violations(
            benchmark.where(is_small_group), "benchmark_reliable"
        ),
        "small_groups_unflagged": count_violations(outliers, is_small_group),
    }
    return union_with_label("rule_name", rules).selectExpr(
        "*", "violations = 0 AS passed"
    )

"""Reconcile expected and exported values, allowing for rounding error in floating-point sums."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from peerlens.functions.expressions import literal
from peerlens.operators.combine import full_outer_join_all
from peerlens.sources.scratch import materialize

RELATIVE_TOLERANCE = 1e-9


def reconcile(
    expected: DataFrame,
    exported: DataFrame,
    keys: Sequence[str],
    absolute_tolerance: str,
) -> DataFrame:
    """Compare `value` for every key in either input, adding a per-row `passed` flag and an overall `all_passed` flag.

    Two values pass if they differ by at most the SQL expression `absolute_tolerance` or the relative tolerance,
    whichever is greater. A null or missing value matches only another null or missing value.
    """
    join_inputs = [
        expected.selectExpr(*keys, "double(value) AS expected_value"),
        exported.selectExpr(*keys, "double(value) AS exported_value"),
    ]
    tolerance = f"greatest({absolute_tolerance}, {literal(RELATIVE_TOLERANCE)} * abs(expected_value))"
    passed = f"expected_value <=> exported_value OR (abs(expected_value - exported_value) <= {tolerance}) IS TRUE"
    comparison = materialize(
        full_outer_join_all(join_inputs, keys).selectExpr("*", f"{passed} AS passed")
    )
    return comparison.withColumn(
        "all_passed", comparison.selectExpr("bool_and(passed)").scalar()
    )

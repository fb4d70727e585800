"""Approximate aggregates backed by fixed-size sketches, which merge across tasks regardless of group size."""

from collections.abc import Iterable

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000

# 2 ** 14 HyperLogLog registers give a standard error of 0.8% in at most 16 KB. Small sets use less memory.
HLL_PRECISION_BITS = 14


def approx_quantiles(column: str, levels: Iterable[float]) -> str:
    """Build an aggregate expression that returns an array with one approximate quantile per level."""
    return f"approx_percentile({column}, array({', '.join(f'{level}D' for level in levels)}), {QUANTILE_ACCURACY})"


def distinct_sketch(column: str) -> str:
    """Build an HLL sketch aggregate of distinct non-null values. Values are hashed first because Spark would skip ''."""
    return f"hll_sketch_agg(nvl2({column}, xxhash64({column}), NULL), {HLL_PRECISION_BITS})"

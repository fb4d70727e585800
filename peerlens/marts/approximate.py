"""Sketch-based distinct provider counts and median prices that avoid shuffling one row per provider."""

from pyspark.sql import DataFrame

from peerlens.functions.expressions import aliased_columns
from peerlens.functions.sketches import approx_quantiles, distinct_sketch
from peerlens.marts.procedures import PROCEDURE_YEAR

SLICERS = {
    "by_year": "source_year",
    "by_specialty": "provider_specialty",
    "by_state": "provider_state",
}


def approx_procedure_year(lines: DataFrame) -> DataFrame:
    """Aggregate by procedure and year in one pass. Only the provider count and median price are approximate."""
    return lines.groupBy(*PROCEDURE_YEAR).agg(
        *aliased_columns(
            line_count="count(*)",
            total_payment="sum(est_total_payment)",
            approx_provider_count=f"hll_sketch_estimate({distinct_sketch('rendering_npi')})",
            approx_median_payment=f"{approx_quantiles('avg_payment_amt', [0.5])}[0]",
        )
    )


def approx_provider_counts(provider_year: DataFrame) -> DataFrame:
    """Estimate distinct provider counts for every combination of the year, specialty and state slicers.

    Distinct counts are not additive, but HLL sketches are mergeable. Sketches are built once at the finest grain and
    then unioned for each of the eight grouping sets.
    """
    sketches = provider_year.groupBy(*SLICERS.values()).agg(
        *aliased_columns(cell_rows="count(*)", sketch=distinct_sketch("rendering_npi"))
    )
    cube = sketches.cube(*SLICERS.values()).agg(
        *aliased_columns(
            **{flag: f"grouping({column}) = 0" for flag, column in SLICERS.items()},
            provider_years="sum(cell_rows)",
            approx_provider_count="hll_sketch_estimate(hll_union_agg(sketch))",
        )
    )
    return cube.select(
        *SLICERS, *SLICERS.values(), "provider_years", "approx_provider_count"
    )

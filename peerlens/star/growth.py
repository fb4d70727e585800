"""Year-over-year growth per saved selection, with current and prior-year totals."""

from pyspark.sql import DataFrame

from peerlens.functions.expressions import aliased_columns, over
from peerlens.operators.combine import union_with_label
from peerlens.star.evaluation import Star, evaluate_selections
from peerlens.star.selections import (
    Selections,
    kept_by_own_selection,
    restrict_selections,
)


def growth_by_selection(star: Star, selections: Selections) -> DataFrame:
    """Compute payment and service growth per selection at the `year`, `region` and `all` grains.

    A group spanning multiple years reports its latest selected year. The baseline is the previous calendar year, even
    if it is not selected, with all other filters applied. Growth is null if that year has no data.
    """
    measures = ["total_payments", "total_services"]
    regional_df = evaluate_selections(
        star, measures, selections.drop("source_year"), ["census_region", "source_year"]
    )
    national_df = regional_df.groupBy("selection_id", "source_year").agg(
        *aliased_columns(**{name: f"sum({name})" for name in measures})
    )
    series_keys = ["selection_id", "grain", "census_region"]
    prior_year_window = over(
        series_keys, "source_year RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING"
    )
    return (
        union_with_label(
            "grain", {"region": regional_df, "year": national_df, "all": national_df}
        )
        .selectExpr(
            *series_keys,
            "source_year",
            "total_payments AS current_payments",
            f"max(total_payments) {prior_year_window} AS prior_payments",
            "total_services AS current_services",
            f"max(total_services) {prior_year_window} AS prior_services",
        )
        .transform(
            kept_by_own_selection, restrict_selections(selections, "source_year")
        )
        .selectExpr(
            "*",
            f"grain = 'year' OR source_year = max(source_year) {over(series_keys)} AS is_shown",
        )
        .where("is_shown")
        .withColumnRenamed("source_year", "current_year")
        .selectExpr(
            "* EXCEPT (is_shown)",
            "try_divide(current_payments - prior_payments, prior_payments) AS yoy_payment_pct_change",
            "try_divide(current_services - prior_services, prior_services) AS yoy_services_pct_change",
        )
    )

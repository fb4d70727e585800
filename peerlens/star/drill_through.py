"""Drill-through lookups that fetch a few providers' rows from the published star schema without a full scan."""

from pyspark.sql import DataFrame

from peerlens.functions.expressions import is_in
from peerlens.sources.scratch import materialize
from peerlens.star.evaluation import Star

MAX_LISTED_VALUES = 1000


def drill_through(star: Star, fact: str, names: DataFrame) -> DataFrame:
    """Return the fact rows for providers whose latest name is in `names`, with `provider_name` as the first column.

    The name-to-ID lookup uses the provider dimension's Bloom filters, and the ID filter uses the fact table's
    range layout to skip data.
    """
    providers_df = materialize(
        _filter_by_values(
            star["dim_provider"].select("rendering_npi", "provider_name"), names
        )
    )
    fact_df = _filter_by_values(star[fact], providers_df.select("rendering_npi"))
    return fact_df.join(providers_df, "rendering_npi").select(
        "provider_name", *fact_df.columns
    )


def _filter_by_values(rows: DataFrame, values_df: DataFrame) -> DataFrame:
    """Filter `rows` to the values in a single-column DataFrame. Small sets use an IN filter for predicate pushdown."""
    (column,) = values_df.columns
    distinct_values = [
        value for (value,) in values_df.distinct().take(MAX_LISTED_VALUES + 1)
    ]
    if len(distinct_values) > MAX_LISTED_VALUES:
        return rows.join(values_df, column, "left_semi")
    return rows.where(
        is_in(column, [value for value in distinct_values if value is not None])
    )

"""Represent saved filter selections as a DataFrame and match rows against all of them in one pass.

A selections DataFrame has a `selection_id` and one array column named after each filterable attribute. A null or empty
array matches all rows. Otherwise the row's value must be in the array, and null values never match.
"""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession

from peerlens.functions.expressions import Scalar, aliased_columns
from peerlens.sources.inputs import create_local_df

Filters = Mapping[str, Collection[Scalar] | None]
Selections = DataFrame

# Maps each attribute to its array column in the saved selections, ordered from least to most selective.
SLICER_LIST_COLUMNS = {
    "source_year": "source_years",
    "census_region": "regions",
    "state_code": "states",
    "provider_specialty": "specialties",
    "hcpcs_code": "hcpcs_codes",
    "provider_name": "provider_names",
}


def read_selections(saved_df: DataFrame) -> Selections:
    """Convert the report's saved slicer settings to a selections DataFrame."""
    return saved_df.select("selection_id", *aliased_columns(**SLICER_LIST_COLUMNS))


def selections_from_filters(
    spark: SparkSession, filters_by_id: Mapping[int, Filters]
) -> Selections:
    """Build selections from filters by ID. Values are stored as strings and cast to the attribute type when matched."""
    attributes = sorted(
        {
            name
            for filters in filters_by_id.values()
            for name, values in filters.items()
            if values
        }
    )
    rows = [
        [
            selection_id,
            *(
                [
                    None if value is None else str(value)
                    for value in filters.get(name) or ()
                ]
                for name in attributes
            ),
        ]
        for selection_id, filters in filters_by_id.items()
    ]
    return create_local_df(
        spark,
        rows,
        "selection_id bigint"
        + "".join(f", {name} array<string>" for name in attributes),
    )


def get_slicer_attributes(selections: Selections) -> list[str]:
    return [name for name in selections.columns if name != "selection_id"]


def restrict_selections(selections: Selections, *attributes: str) -> Selections:
    """Keep only each selection's filters on the given attributes."""
    return selections.selectExpr(
        "selection_id", *(name for name in attributes if name in selections.columns)
    )


def get_selected_values(selections: Selections, attribute: str) -> DataFrame:
    """Return an attribute's selected values across all selections, including duplicates."""
    return selections.selectExpr(f"explode({attribute}) AS {attribute}")


def with_selection_ids(rows: DataFrame, selections: Selections) -> DataFrame:
    """Return each row once per matching selection, with `selection_id` first. Attributes must be columns of `rows`.

    An inverted index keys each selection by the values of its most selective filter, or by an empty term if it has no
    filters. Joining rows to the index on their attribute values yields each candidate selection exactly once. The
    remaining filters are applied after the join.
    """
    selectivity = {name: rank for rank, name in enumerate(SLICER_LIST_COLUMNS)}
    attributes = sorted(
        get_slicer_attributes(selections),
        key=lambda name: -selectivity.get(name, len(selectivity)),
    )
    anchor_args = ", ".join(
        [*(f"nvl2(_chosen_{name}, '{name}', NULL)" for name in attributes), "''"]
    )
    term_exprs = [
        f"if(_anchor = '{name}', transform(array_distinct(_chosen_{name}), one -> '{name}=' || one), NULL)"
        for name in attributes
    ]
    filters_df = _cast_selection_lists(selections, rows).selectExpr(
        "*", f"coalesce({anchor_args}) AS _anchor"
    )
    index_df = filters_df.selectExpr(
        "selection_id",
        f"""explode(coalesce({", ".join([*term_exprs, "array('')"])})) AS _term""",
        *(
            f"if(_anchor = '{name}', NULL, _chosen_{name}) AS _chosen_{name}"
            for name in attributes
        ),
    )
    row_terms = ", ".join([*(f"'{name}=' || {name}" for name in attributes), "''"])
    candidates_df = rows.selectExpr("*", f"explode(array({row_terms})) AS _term").join(
        index_df, "_term"
    )
    return candidates_df.where(_selection_predicate(attributes)).selectExpr(
        "selection_id", *rows.columns
    )


def kept_by_own_selection(rows: DataFrame, selections: Selections) -> DataFrame:
    """Return the rows that match the filters of the selection referenced by their `selection_id`."""
    joined_df = rows.join(_cast_selection_lists(selections, rows), "selection_id")
    return joined_df.where(
        _selection_predicate(get_slicer_attributes(selections))
    ).selectExpr(*rows.columns)


def _cast_selection_lists(selections: Selections, rows: DataFrame) -> DataFrame:
    """Cast each array's elements to the column type in `rows`, as `_chosen_<attribute>`. Empty arrays become null."""
    column_types = dict(rows.dtypes)
    cast_exprs = (
        f"if(array_size({name}) > 0, try_cast({name} AS array<{column_types[name]}>), NULL) AS _chosen_{name}"
        for name in get_slicer_attributes(selections)
    )
    return selections.selectExpr("selection_id", *cast_exprs)


def _selection_predicate(attributes: Collection[str]) -> str:
    predicates = [
        f"(_chosen_{name} IS NULL OR array_contains(_chosen_{name}, {name}))"
        for name in attributes
    ]
    return " AND ".join(predicates) or "true"

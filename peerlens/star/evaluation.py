"""Evaluate star schema measures with arbitrary grouping attributes and filters.

Each fact table is joined only to the required dimensions and aggregated independently. The aggregates are then joined
on the grouping keys, which avoids fan-out between fact tables.

- A filter applies only to fact tables related to its attribute. An empty filter matches all rows.
- Grouping a measure by an unrelated attribute raises an error.
- Fact rows with no matching dimension row go into the null group, so totals are preserved.
- Growth measures compare against the previous calendar year, even if that year is not selected. Groups that span
  multiple years report growth for the latest one.

Each fact table is scanned once for all subtotals and selections. Provider-level facts are pre-aggregated by cell (a
combination of grouping and slicer values) before rows are replicated per subtotal and selection.
"""

from collections import ChainMap
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerlens.functions.expressions import is_in, literal, aliased_columns
from peerlens.operators.combine import full_outer_join_all
from peerlens.operators.panel import with_calendar_growth
from peerlens.operators.rollups import roll_up
from peerlens.sources.scratch import materialize
from peerlens.star.measures import (
    DIMENSIONS,
    FACT_ATTRIBUTES,
    GROWTH_MEASURES,
    MEASURES,
    Measure,
)
from peerlens.star.selections import (
    Filters,
    Selections,
    get_slicer_attributes,
    get_selected_values,
    kept_by_own_selection,
    restrict_selections,
    with_selection_ids,
)

Grains = Mapping[str, Sequence[str]]

YEAR = "source_year"

# These fact tables can be heavily skewed by provider or procedure.
LINE_LEVEL_FACTS = {"fact_provider_service_year"}


class Star(Protocol):
    """Lookup of star schema tables by name, such as an export, a dict, or lazily derived tables."""

    def __getitem__(self, name: str) -> DataFrame: ...


def evaluate(
    star: Star,
    measures: Sequence[str],
    by: Sequence[str] = (),
    filters: Filters | None = None,
) -> DataFrame:
    """Return one row per distinct combination of `by` values, with one column per measure."""
    return _evaluate(star, measures, _GroupingSpec(by, filters or {}))


def evaluate_grains(
    star: Star,
    measures: Sequence[str],
    grains: Grains,
    filters: Filters | None = None,
    selections: Selections | None = None,
) -> DataFrame:
    """Evaluate measures for each grouping set in `grains`, labelled in the `grain` column.

    If `selections` is given, every grouping set is evaluated per `selection_id`.
    """
    by = list(
        dict.fromkeys(
            attribute for grouping in grains.values() for attribute in grouping
        )
    )
    return _evaluate(
        star, measures, _GroupingSpec(by, filters or {}, grains, selections)
    )


def evaluate_selections(
    star: Star, measures: Sequence[str], selections: Selections, by: Sequence[str] = ()
) -> DataFrame:
    """Evaluate measures for every `selection_id` in one pass. If `by` is empty, every selection gets a row."""
    return _evaluate(star, measures, _GroupingSpec(by, {}, selections=selections))


def fact_rows(
    star: Star,
    fact: str,
    attributes: Sequence[str] = (),
    filters: Filters | None = None,
) -> DataFrame:
    """Return the fact rows matching the applicable filters, with the requested attributes as columns."""
    applicable_filters = {
        attribute: filters[attribute]
        for attribute in _related_attributes(fact, filters or ())
        if filters[attribute]
    }
    return _with_attributes(star, fact, [*attributes, *applicable_filters]).where(
        _filter_predicate(applicable_filters)
    )


def with_dimension(
    df: DataFrame,
    star: Star,
    name: str,
    attributes: Iterable[str],
    skewed: bool = False,
) -> DataFrame:
    """Left-join dimension attributes, replacing any existing columns of the same name.

    Set `skewed` when `df` may have hot join keys. The lookup is then materialized so that Spark can either broadcast it
    based on its known size or split the hot key. Neither is possible while the lookup is still being aggregated.
    """
    dimension = DIMENSIONS[name]
    columns = {attribute: dimension.attributes[attribute] for attribute in attributes}
    lookup_df = star[name].select(
        *aliased_columns(**{dimension.fact_column: dimension.key}, **columns)
    )
    return df.drop(*columns).join(
        materialize(lookup_df) if skewed else lookup_df, dimension.fact_column, "left"
    )


def _reachable_attributes(fact: str) -> set[str]:
    fact_attributes = FACT_ATTRIBUTES[fact]
    related_dimensions = (
        dimension
        for dimension in DIMENSIONS.values()
        if dimension.fact_column in fact_attributes
    )
    return {
        *fact_attributes,
        *(
            attribute
            for dimension in related_dimensions
            for attribute in dimension.attributes
        ),
    }


def _with_attributes(star: Star, fact: str, attributes: Collection[str]) -> DataFrame:
    if unrelated := set(attributes) - _reachable_attributes(fact):
        raise ValueError(f"{fact} is not related to {', '.join(sorted(unrelated))}")
    df = star[fact]
    for name, dimension in DIMENSIONS.items():
        if required_attributes := [
            attribute for attribute in dimension.attributes if attribute in attributes
        ]:
            df = with_dimension(
                df, star, name, required_attributes, skewed=fact in LINE_LEVEL_FACTS
            )
    return df


def _related_attributes(fact: str, attributes: Collection[str]) -> list[str]:
    if unknown := set(attributes).difference(
        *map(_reachable_attributes, FACT_ATTRIBUTES)
    ):
        raise ValueError(f"unknown attribute: {', '.join(sorted(unknown))}")
    return [
        attribute
        for attribute in attributes
        if attribute in _reachable_attributes(fact)
    ]


def _filter_predicate(filters: Filters) -> str:
    return (
        " AND ".join(
            is_in(attribute, values) for attribute, values in filters.items() if values
        )
        or "true"
    )


@dataclass(frozen=True)
class _GroupingSpec:
    """Grouping and filtering options for a measure query. `by` includes the attributes of all `grains`."""

    by: Sequence[str]
    filters: Filters
    grains: Grains | None = None
    selections: Selections | None = None

    @property
    def keys(self) -> list[str]:
        optional_keys = {"selection_id": self.selections, "grain": self.grains}
        return [
            *(name for name, value in optional_keys.items() if value is not None),
            *self.by,
        ]

    @property
    def slicers(self) -> list[str]:
        return [] if self.selections is None else get_slicer_attributes(self.selections)

    def spread(self, df: DataFrame, slicers: Sequence[str]) -> DataFrame:
        """Replicate each row once per group it belongs to, populating that group's `keys`."""
        if self.selections is not None:
            df = with_selection_ids(df, restrict_selections(self.selections, *slicers))
        if self.grains is not None:
            df = df.selectExpr(
                "*", f"explode(array({', '.join(map(literal, self.grains))})) AS grain"
            )
        return self.subtotalled(df)

    def subtotalled(self, df: DataFrame) -> DataFrame:
        """Set grouping attributes to null where they are not part of the row's `grain`."""
        if self.grains is None:
            return df
        grain_labels = {
            name: [label for label, grouping in self.grains.items() if name in grouping]
            for name in self.by
        }
        return df.withColumns(
            {
                name: F.expr(f"if({is_in('grain', grain_labels[name])}, {name}, NULL)")
                for name in grain_labels
            }
        )


def _evaluate(star: Star, names: Sequence[str], spec: _GroupingSpec) -> DataFrame:
    if not names:
        raise ValueError("name at least one measure")
    if unknown := set(names) - MEASURES.keys() - GROWTH_MEASURES.keys():
        raise ValueError(f"unknown measure: {', '.join(sorted(unknown))}")
    measures_by_fact: dict[str, dict[str, Measure]] = {}
    for name in (name for name in names if name in MEASURES):
        measures_by_fact.setdefault(MEASURES[name].fact, {})[name] = MEASURES[name]
    result_dfs = [
        _evaluate_on_fact(star, fact, measures, spec)
        for fact, measures in measures_by_fact.items()
    ]
    if growth_measures := {
        name: GROWTH_MEASURES[name] for name in names if name in GROWTH_MEASURES
    }:
        result_dfs.append(_evaluate_growth(star, growth_measures, spec))
    if spec.keys == ["selection_id"]:
        result_dfs.append(spec.selections.select("selection_id"))
    measure_exprs = (
        (
            name
            if name in growth_measures
            else f"coalesce({name}, {MEASURES[name].when_empty}) AS {name}"
        )
        for name in names
    )
    return full_outer_join_all(result_dfs, spec.keys).selectExpr(
        *spec.keys, *measure_exprs
    )


def _evaluate_on_fact(
    star: Star, fact: str, measures: Mapping[str, Measure], spec: _GroupingSpec
) -> DataFrame:
    slicers = _related_attributes(fact, spec.slicers)
    cell_keys = list(dict.fromkeys([*spec.by, *slicers]))
    fact_df = fact_rows(
        _mask_unselected_names(star, spec, cell_keys), fact, cell_keys, spec.filters
    )
    # The year is null in subtotals across years, so measures read it from a copy of the column.
    fact_df = (
        fact_df.withColumn("fact_year", F.col(YEAR))
        if YEAR in FACT_ATTRIBUTES[fact]
        else fact_df
    )
    aggregates = list(
        dict.fromkeys(agg for measure in measures.values() for agg in measure.totals)
    )
    # For plain sums over a few subtotals, Spark's partial aggregation performs as well as pre-aggregating by cell.
    has_distinct_subtotals = spec.grains is not None and any(
        agg.member for agg in aggregates
    )
    if not (has_distinct_subtotals or aggregates and spec.selections is not None):
        agg_exprs = aliased_columns(
            **{name: measure.sql for name, measure in measures.items()}
        )
        return spec.spread(fact_df, slicers).groupBy(*spec.keys).agg(*agg_exprs)
    aliases = {agg: f"_total_{position}" for position, agg in enumerate(aggregates)}
    rollup_df = roll_up(
        fact_df,
        cell_keys,
        lambda cells_df: spec.spread(cells_df, slicers),
        spec.keys,
        {name: agg for agg, name in aliases.items()},
        affinity=[name for name in cell_keys if name != YEAR],
    )
    formulas = {
        name: measure.formula.format(*map(aliases.get, measure.totals))
        for name, measure in measures.items()
    }
    return rollup_df.select(*spec.keys, *aliased_columns(**formulas))


def _mask_unselected_names(
    star: Star, spec: _GroupingSpec, cell_keys: Sequence[str]
) -> Star:
    """If provider names are used only as a slicer, null out unselected names so their rows pre-aggregate together."""
    required_attributes = DIMENSIONS["dim_provider"].attributes.keys() & {
        *cell_keys,
        *spec.filters,
    }
    if required_attributes != {"provider_name"} or "provider_name" in {
        *spec.by,
        *spec.filters,
    }:
        return star
    selected_df = star["dim_provider"].join(
        get_selected_values(spec.selections, "provider_name"),
        "provider_name",
        "left_semi",
    )
    return ChainMap({"dim_provider": selected_df}, star)


def _evaluate_growth(
    star: Star, growth_measures: Mapping[str, str], spec: _GroupingSpec
) -> DataFrame:
    """Compute growth from each group's yearly totals, applying year filters afterwards to keep prior years available."""
    grains, selections = spec.grains, spec.selections
    all_years_spec = _GroupingSpec(
        list(dict.fromkeys([*spec.by, YEAR])),
        {**spec.filters, YEAR: None},
        grains and {label: [*grouping, YEAR] for label, grouping in grains.items()},
        None if selections is None else selections.drop(YEAR),
    )
    series_keys = [key for key in spec.keys if key != YEAR]
    growth_df = with_calendar_growth(
        _evaluate(star, list(growth_measures.values()), all_years_spec),
        series_keys,
        YEAR,
        growth_measures,
    )
    filtered_df = growth_df.where(_filter_predicate({YEAR: spec.filters.get(YEAR)}))
    if selections is not None:
        filtered_df = kept_by_own_selection(
            filtered_df, restrict_selections(selections, YEAR)
        )
    latest_exprs = aliased_columns(
        **{name: f"max_by({name}, fact_year)" for name in growth_measures}
    )
    return (
        spec.subtotalled(filtered_df.withColumn("fact_year", F.col(YEAR)))
        .groupBy(*spec.keys)
        .agg(*latest_exprs)
    )

"""Export the star schema as Parquet for a reporting tool."""

from collections.abc import Callable, Collection
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame

from peerlens.session import run_concurrently
from peerlens.sources.census import census_state_regions
from peerlens.sources.layouts import RangeLayout
from peerlens.sources.table_store import TableStore, row_counts
from peerlens.star import tables

# Tables copied unchanged from the warehouse, as `export name: warehouse name`.
COPIED_TABLES = {
    "fact_provider_service_year": "provider_service_latest",
    "fact_specialty_year": "specialty_year",
    "fact_state_year": "state_year",
    "fact_procedure_year": "procedure_year",
    "fact_procedure_specialty_mix": "procedure_specialty_mix",
}

# Tables that scale with the number of providers are sorted by the columns that reports filter on.
BY_YEAR_AND_PROVIDER = RangeLayout(
    ("source_year", "rendering_npi"), searched=("rendering_npi",)
)
LAYOUTS = {
    "fact_provider_year": BY_YEAR_AND_PROVIDER,
    "fact_model_predictions": BY_YEAR_AND_PROVIDER,
    "fact_provider_service_year": RangeLayout(
        ("rendering_npi", "hcpcs_code", "est_total_payment")
    ),
    "dim_provider": RangeLayout(("rendering_npi",), searched=("provider_name",)),
}


def export_star(
    warehouse: TableStore,
    export_store: TableStore,
    state_regions: DataFrame | None = None,
    only: Collection[str] | None = None,
    rows_per_group: int = RangeLayout.rows_per_group,
) -> DataFrame:
    """Overwrite all exported tables, or those listed in `only`, and return row counts read back from the output.

    The two model tables are skipped if the warehouse has no predictions or metrics. `state_regions` defaults to the
    built-in census lookup. Fact rows with no matching dimension row are kept. The large tables are laid out so that
    year or provider filters prune all but a few row groups, each with at most `rows_per_group` rows.
    """
    regions_df = (
        census_state_regions(warehouse.spark)
        if state_regions is None
        else state_regions
    )
    sources: dict[str, Callable[[], DataFrame]] = {
        "fact_provider_year": lambda: tables.fact_provider_year(
            warehouse["provider_year"], warehouse["provider_benchmark"]
        ),
        **{
            name: partial(warehouse.read, source)
            for name, source in COPIED_TABLES.items()
        },
        "dim_provider": lambda: tables.dim_provider(warehouse["provider_year"]),
        "dim_hcpcs": lambda: tables.dim_hcpcs(warehouse["procedure_year"]),
        "dim_geography": lambda: tables.dim_geography(
            warehouse["provider_year"], regions_df
        ),
        "dim_year": lambda: tables.dim_year(warehouse["provider_year"]),
        "dim_specialty": lambda: tables.dim_specialty(warehouse["provider_year"]),
        "dim_place_of_service": lambda: tables.dim_place_of_service(
            warehouse["provider_service_latest"]
        ),
    }
    if "model_predictions" in warehouse and "model_metrics" in warehouse:
        sources["fact_model_predictions"] = partial(warehouse.read, "model_predictions")
        sources["dim_model_metrics"] = lambda: warehouse["model_metrics"].select(
            "model", "metric", "metric_value"
        )
    names = [name for name in sources if only is None or name in only]

    def export_table(name: str) -> DataFrame:
        layout = (
            replace(LAYOUTS[name], rows_per_group=rows_per_group)
            if name in LAYOUTS
            else None
        )
        return export_store.write(name, sources[name](), layout=layout)

    return row_counts(
        dict(
            zip(
                names,
                run_concurrently(
                    warehouse.spark, [partial(export_table, name) for name in names]
                ),
            )
        )
    )

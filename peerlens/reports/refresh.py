"""Precompute and store every page's datasets so that a reporting tool can read them directly."""

from functools import partial

from pyspark.sql import DataFrame

from peerlens.functions.expressions import aliased_columns
from peerlens.operators.combine import union_with_label
from peerlens.reports import pages, sliced
from peerlens.session import run_concurrently
from peerlens.sources.table_store import TableStore
from peerlens.star.evaluation import Star
from peerlens.star.selections import read_selections

PER_SELECTION_REPORTS = {
    "report_overview": pages.overview,
    "report_trends": pages.trends,
    "report_cards": sliced.cards,
    "report_provider_sliced": sliced.provider_table,
    "report_outliers_sliced": sliced.outlier_list,
    "report_rankings_sliced": sliced.rankings,
    "report_procedure_specialty_mix": sliced.procedure_specialties,
}
UNSLICED_REPORTS = {
    "report_provider_scatter": pages.provider_scatter,
    "report_provider_procedure_mix": pages.provider_procedure_mix,
    "report_procedure_geography": pages.procedure_geography,
    "report_models": pages.model_table,
}


def refresh_report(
    export: Star, saved_selections: DataFrame, report_store: TableStore
) -> DataFrame:
    """Overwrite the eleven datasets in `report_store` from a published star schema, and return their row counts.

    Per-selection datasets have one count for each saved selection, 0 if no rows match. The others have a single
    count with a null `selection_id`. An interrupted refresh is safe to rerun.
    """
    selections = read_selections(saved_selections)

    def write_and_count(name: str) -> DataFrame:
        if name in UNSLICED_REPORTS:
            written = report_store.write(name, UNSLICED_REPORTS[name](export))
            return written.selectExpr(
                "bigint(NULL) AS selection_id", "count(*) AS row_count"
            )
        counts = (
            report_store.write(name, PER_SELECTION_REPORTS[name](export, selections))
            .groupBy("selection_id")
            .count()
        )
        selection_counts = saved_selections.join(counts, "selection_id", "left")
        return selection_counts.select(
            "selection_id", *aliased_columns(row_count="coalesce(count, 0)")
        )

    dataset_names = [*PER_SELECTION_REPORTS, *UNSLICED_REPORTS]
    row_counts = run_concurrently(
        report_store.spark, [partial(write_and_count, name) for name in dataset_names]
    )
    return union_with_label("dataset_name", dict(zip(dataset_names, row_counts)))

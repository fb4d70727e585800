"""Report page tables and cards, evaluated for all saved selections at once. Each page applies only its own slicer.

Slicers filter already computed rows: peer groups, flags and national shares are never recalculated.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerlens.operators.combine import melt, union_with_label
from peerlens.operators.ranking import with_row_number
from peerlens.reports import pages
from peerlens.star.evaluation import Star, evaluate, evaluate_selections
from peerlens.star.selections import Selections, restrict_selections, with_selection_ids

# For each page, maps card names to the measures they display.
CARDS = {
    "provider": {
        name: name for name in ("avg_percentile_rank", "avg_relative_cost_ratio")
    },
    "specialty": {"total_payments": "specialty_payments"},
    "geography": {
        "total_payments": "state_payments",
        "provider_count": "state_provider_count",
    },
    "outliers": {
        name: name
        for name in (
            "benchmarkable_provider_count",
            "high_cost_provider_count",
            "high_cost_provider_rate",
        )
    },
    "procedure": {"distinct_procedures": "distinct_procedures"},
}

RANKING_COLUMNS = (
    "selection_id",
    "page",
    "item",
    "item_label",
    "census_region",
    "total_payments",
    "total_services",
    "total_beneficiary_lines",
    "provider_count",
    "payment_per_provider",
    "payment_per_beneficiary",
    "payment_per_service",
    "share_of_national_spend",
    "latest_median_payment_per_service",
)


def provider_table(star: Star, selections: Selections) -> DataFrame:
    """Return all years of the provider table for providers whose latest name is selected."""
    return with_selection_ids(
        pages.provider_table(star), _selections_for_page("provider", selections)
    )


def outlier_list(star: Star, selections: Selections) -> DataFrame:
    """Return the flagged provider-years for the selected specialties."""
    return with_selection_ids(
        pages.outlier_list(star), _selections_for_page("outliers", selections)
    )


def procedure_specialties(star: Star, selections: Selections) -> DataFrame:
    """Return latest-year payments for the selected procedures, grouped by billing specialty."""
    return evaluate_selections(
        star,
        ["mix_payments"],
        _selections_for_page("procedure", selections),
        ["provider_specialty"],
    )


def rankings(
    star: Star, selections: Selections, top: int = pages.TOP_SEGMENTS
) -> DataFrame:
    """Re-rank the selected specialties, states and procedures by payments. Columns missing from a page are null."""
    page_dfs = {}
    for page, (group_cols, measures) in pages.RANKED_TABLES.items():
        page_df = evaluate(star, list(measures.values()), group_cols).toDF(
            *group_cols, *measures
        )
        selected_df = with_selection_ids(
            page_df, _selections_for_page(page, selections)
        )
        page_dfs[page] = selected_df.withColumnsRenamed(
            dict(zip(group_cols, ["item", "item_label"]))
        )
    order_by = [F.desc_nulls_last("total_payments"), F.asc_nulls_last("item")]
    items_df = union_with_label("page", page_dfs).select(*RANKING_COLUMNS)
    ranked_df = with_row_number(
        items_df, ["selection_id", "page"], order_by, "payment_rank"
    )
    return ranked_df.selectExpr("*", f"payment_rank <= {top} AS in_top_{top}")


def cards(star: Star, selections: Selections) -> DataFrame:
    """Return the nine card values across five pages for every selection, including those that match no rows."""
    card_dfs = {}
    for page, measures in CARDS.items():
        totals_df = evaluate_selections(
            star, list(measures.values()), _selections_for_page(page, selections)
        )
        card_dfs[page] = melt(
            totals_df.toDF("selection_id", *measures),
            ["selection_id"],
            list(measures),
            "card",
            "double",
        )
    return union_with_label("page", card_dfs).selectExpr(
        "selection_id", "page", "card", "value AS figure"
    )


def _selections_for_page(page: str, selections: Selections) -> Selections:
    return restrict_selections(selections, pages.SLICERS[page])

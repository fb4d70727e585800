"""Import precomputed model scores into the warehouse and evaluate them against actuals.

Scores are bucketed by provider on import. Actuals change with every corrected file, so the evaluation is rerun after
each rebuild, using a bucketed join that avoids a shuffle.
"""

from functools import partial

from pyspark.sql import DataFrame

from peerlens.marts.providers import PROVIDER_YEAR
from peerlens.ml import scores
from peerlens.operators.panel import join_panels
from peerlens.plans.warehouse import Warehouse
from peerlens.session import run_concurrently

_bucketed_join = partial(join_panels, entity="rendering_npi", period="source_year")


def import_scores(
    warehouse: Warehouse, payment_forecasts: DataFrame, high_cost_scores: DataFrame
) -> None:
    """Overwrite the warehouse's two score tables, dropping duplicates and null or non-finite scores.

    A score is kept even if its provider has no service lines in that year, since they may arrive in a later file.
    """

    def write_scores(name: str, df: DataFrame, score_column: str) -> DataFrame:
        return warehouse.write(
            name,
            scores.deduplicate_finite_scores(
                df.select(*PROVIDER_YEAR, score_column), score_column
            ),
        )

    jobs = [
        partial(
            write_scores, "payment_forecasts", payment_forecasts, "predicted_payment"
        ),
        partial(
            write_scores, "high_cost_scores", high_cost_scores, "predicted_probability"
        ),
    ]
    run_concurrently(warehouse.spark, jobs)


def join_predictions_to_actuals(warehouse: Warehouse) -> DataFrame:
    """Join both models' imported scores to the warehouse's current actuals, where available."""
    labels = scores.labels_from_benchmark(warehouse["provider_benchmark"])
    return scores.union_predictions(
        scores.join_forecasts_to_actuals(
            warehouse["payment_forecasts"], warehouse["provider_year"], _bucketed_join
        ),
        scores.join_scores_to_labels(
            warehouse["high_cost_scores"], labels, _bucketed_join
        ),
    )


def evaluate_scores(warehouse: Warehouse) -> DataFrame:
    """Write the imported scores to `model_predictions` for export, then write and return their `model_metrics`."""
    predictions = warehouse.write(
        "model_predictions", join_predictions_to_actuals(warehouse)
    )
    return warehouse.write("model_metrics", scores.latest_model_metrics(predictions))

"""Exact model evaluation metrics, computed per group.

Regression inputs have `actual_payment` and `predicted_payment` columns. Classification inputs have `actual_label`
(1 for the positive class, otherwise 0) and `predicted_probability`.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerlens.functions.expressions import aliased_columns, over, ratio_or_zero
from peerlens.ml.specs import DECISION_CUTOFF
from peerlens.operators.hot_groups import with_running_totals
from peerlens.sources.scratch import materialize

BY_YEAR = ("source_year",)


def regression_metrics(
    df: DataFrame,
    by: Sequence[str] = BY_YEAR,
    actual: str = "actual_payment",
    predicted: str = "predicted_payment",
) -> DataFrame:
    """Compute mean absolute error, root mean squared error and R-squared.

    R-squared is null for a single-row group. If all actual values are equal, it is 1 for a perfect fit, otherwise 0.
    """
    mse = "avg(error * error)"
    r2 = f"""CASE WHEN count(*) < 2 THEN NULL
                  WHEN min(actual) = max(actual) THEN double({mse} = 0)
                  ELSE 1 - try_divide({mse}, var_pop(actual)) END"""
    errors = df.selectExpr(
        *by, f"{actual} AS actual", f"{predicted} - {actual} AS error"
    )
    return errors.groupBy(*by).agg(
        *aliased_columns(
            n_rows="count(*)", mae="avg(abs(error))", rmse=f"sqrt({mse})", r2=r2
        )
    )


def confusion_counts(
    df: DataFrame, by: Sequence[str] = BY_YEAR, cutoff: float = DECISION_CUTOFF
) -> DataFrame:
    """Count rows and true/false positives/negatives at `cutoff`. Counts are additive across disjoint sets of rows."""
    is_predicted_positive = f"predicted_probability >= {cutoff}"
    return df.groupBy(*by).agg(
        *aliased_columns(
            n_rows="count(*)",
            true_negatives=f"count_if(actual_label = 0 AND NOT {is_predicted_positive})",
            false_positives=f"count_if(actual_label = 0 AND {is_predicted_positive})",
            false_negatives=f"count_if(actual_label = 1 AND NOT {is_predicted_positive})",
            true_positives=f"count_if(actual_label = 1 AND {is_predicted_positive})",
        )
    )


def with_classification_metrics(counts: DataFrame) -> DataFrame:
    """Add precision, recall and F1 to the output of `confusion_counts`. Each is 0 if its denominator is 0."""
    return counts.select(
        "*",
        *aliased_columns(
            **_metric_expressions(
                "true_positives + false_positives", "true_positives + false_negatives"
            )
        ),
    )


def classification_metrics(
    df: DataFrame, by: Sequence[str] = BY_YEAR, cutoff: float = DECISION_CUTOFF
) -> DataFrame:
    """Compute confusion counts, precision, recall and F1 at `cutoff`."""
    return with_classification_metrics(confusion_counts(df, by, cutoff))


def confusion_matrix(
    df: DataFrame, class_names: Sequence[str], by: Sequence[str] = BY_YEAR
) -> DataFrame:
    """Return the confusion matrix in long format, with each cell's count and share of its actual class."""
    negative, positive = map(repr, class_names)
    stack_args = f"""{negative}, {negative}, true_negatives, true_negatives + false_positives,
                {negative}, {positive}, false_positives, true_negatives + false_positives,
                {positive}, {negative}, false_negatives, false_negatives + true_positives,
                {positive}, {positive}, true_positives, false_negatives + true_positives"""
    return (
        confusion_counts(df, by)
        .selectExpr(
            *by,
            f"stack(4, {stack_args}) AS (actual_class, predicted_class, row_count, class_rows)",
        )
        .selectExpr(
            "* EXCEPT (class_rows)",
            "try_divide(row_count, class_rows) AS share_of_actual_class",
        )
    )


def roc_curve(df: DataFrame, by: Sequence[str] = BY_YEAR) -> DataFrame:
    """Return true and false positive counts and rates, using each distinct score as an inclusive threshold."""
    return _cumulative_counts_by_score(df, by).selectExpr(
        *by,
        "predicted_probability AS threshold",
        "running_positives AS true_positives",
        "running_negatives AS false_positives",
        "try_divide(running_positives, total_positives) AS true_positive_rate",
        "try_divide(running_negatives, total_negatives) AS false_positive_rate",
    )


def ranking_metrics(df: DataFrame, by: Sequence[str] = BY_YEAR) -> DataFrame:
    """Compute ROC AUC, with ties counting as half, and non-interpolated average precision.

    Negatives at a given score rank below all higher-scored positives, so concordant pairs are counted without a join.
    """
    concordant_pairs = "sum(negatives * (running_positives - positives / 2))"
    precision_sum = (
        "sum(positives * (running_positives / (running_positives + running_negatives)))"
    )
    metric_columns = aliased_columns(
        n_positives="sum(positives)",
        n_negatives="sum(negatives)",
        roc_auc=f"try_divide({concordant_pairs}, double(sum(positives)) * sum(negatives))",
        pr_auc=ratio_or_zero(precision_sum, "sum(positives)"),
    )
    return _cumulative_counts_by_score(df, by).groupBy(*by).agg(*metric_columns)


def threshold_sweep(df: DataFrame, by: Sequence[str] = BY_YEAR) -> DataFrame:
    """Compute precision, recall and F1 at cutoffs of 1%, 2%, ..., 99%, and flag the lowest cutoff with the best F1.

    Each row is bucketed by the highest cutoff it meets; the sweep is a cumulative sum over those 100 buckets.
    """
    nearest_percent = "rint(predicted_probability * 100)"
    cutoff_bucket = f"int(least(greatest({nearest_percent} - int(predicted_probability < {nearest_percent} / 100), 0), 99))"
    counts = df.groupBy(*by, *aliased_columns(cutoff=cutoff_bucket)).agg(
        *aliased_columns(rows="count(*)", positives="count_if(actual_label = 1)")
    )
    descending_window = over(by, "cutoff_percent DESC")
    return (
        counts.groupBy(*by)
        .agg(
            *aliased_columns(
                counts="map_from_entries(collect_list((cutoff, (rows, positives))))",
                positives="sum(positives)",
            )
        )
        .selectExpr("*", "explode(sequence(1, 99)) AS cutoff_percent")
        .selectExpr(
            *by,
            "cutoff_percent",
            f"sum(coalesce(counts[cutoff_percent].rows, 0)) {descending_window} AS n_flagged",
            f"sum(coalesce(counts[cutoff_percent].positives, 0)) {descending_window} AS true_positives",
            "positives",
        )
        .select("*", *aliased_columns(**_metric_expressions("n_flagged", "positives")))
        .selectExpr(
            "* EXCEPT (positives)",
            f"row_number() {over(by, 'f1_score DESC, cutoff_percent')} = 1 AS is_best",
        )
    )


def _metric_expressions(
    predicted_positives: str, actual_positives: str
) -> dict[str, str]:
    return {
        "precision_score": ratio_or_zero("true_positives", predicted_positives),
        "recall_score": ratio_or_zero("true_positives", actual_positives),
        "f1_score": ratio_or_zero(
            "2 * true_positives", f"{predicted_positives} + {actual_positives}"
        ),
    }


def _cumulative_counts_by_score(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count positives and negatives per distinct score, with running totals in descending score order."""
    count_exprs = {
        "positives": "count_if(actual_label = 1)",
        "negatives": "count_if(actual_label = 0)",
    }
    counts_by_score = materialize(
        df.groupBy(*by, "predicted_probability").agg(*aliased_columns(**count_exprs))
    )
    return with_running_totals(
        counts_by_score, by, [F.desc("predicted_probability")], list(count_exprs)
    )

"""Feature tables for the models and their temporal train/test split."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerlens.functions.expressions import literal, aliased_columns
from peerlens.marts.providers import PROVIDER_YEAR
from peerlens.ml.specs import (
    CATEGORICAL_FEATURES,
    HIGH_COST_MODEL,
    PAYMENT_MODEL,
    PRACTICE_FEATURES,
    ModelSpec,
)
from peerlens.operators.combine import melt
from peerlens.operators.order_statistics import with_ranks
from peerlens.operators.panel import with_previous
from peerlens.operators.ranking import with_row_number
from peerlens.peers.benchmark import (
    BENEFICIARY_COST,
    IS_PEER,
    MIN_PEERS,
    PEER_GROUP,
    peer_group_sizes,
    percentile_rank,
)
from peerlens.peers.outliers import DEFAULT_RULES
from peerlens.sources.scratch import materialize

# The provider-year columns that the features are copied from.
FEATURE_SOURCES = (
    *CATEGORICAL_FEATURES,
    *PRACTICE_FEATURES,
    "services_per_beneficiary",
)
HAS_PAYMENT = "provider_total_payment > 0"


def payment_features(provider_year: DataFrame) -> DataFrame:
    """Build practice features for provider-years with a positive payment, plus lags from the previous such year."""
    lag_cols = {
        "prior_year_payment": "provider_total_payment",
        "prior_year_service_line_count": "service_line_count",
    }
    lagged = with_previous(
        provider_year.where(HAS_PAYMENT), ["rendering_npi"], "source_year", lag_cols
    )
    return lagged.join(
        materialize(peer_group_sizes(provider_year)), list(PEER_GROUP), "left"
    ).selectExpr(
        *PROVIDER_YEAR,
        *CATEGORICAL_FEATURES,
        *PRACTICE_FEATURES,
        PAYMENT_MODEL.target,
        *lag_cols,
        f"if({IS_PEER}, peer_group_size, NULL) AS peer_group_size",
    )


def high_cost_label(rank_expr: str) -> str:
    """Return SQL that evaluates to 1 if the percentile rank is in the top cost decile, and 0 otherwise."""
    return f"int({rank_expr} >= {literal(DEFAULT_RULES.percentile_rank)})"


def with_high_cost_label(provider_year: DataFrame) -> DataFrame:
    """Return members of peer groups of at least `MIN_PEERS`, with the group size and a top-cost-decile label."""
    ranked = with_ranks(provider_year.where(IS_PEER), PEER_GROUP, [BENEFICIARY_COST])
    return ranked.where(f"group_size >= {MIN_PEERS}").selectExpr(
        *provider_year.columns,
        "group_size AS peer_group_size",
        f"{high_cost_label(percentile_rank(BENEFICIARY_COST))} AS is_high_cost_p90",
    )


def high_cost_features(provider_year: DataFrame) -> DataFrame:
    """Return labelled provider-years with only their keys and the high-cost model's features and target."""
    labelled = with_high_cost_label(provider_year)
    return labelled.selectExpr(
        *PROVIDER_YEAR, *HIGH_COST_MODEL.features, HIGH_COST_MODEL.target
    )


FEATURE_BUILDERS = {
    PAYMENT_MODEL: payment_features,
    HIGH_COST_MODEL: high_cost_features,
}


def encode_categoricals(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Ordinal-encode each `output name: input column` pair by sorted distinct value, using -1 for null.

    Codes are independent of row order and frequency, and the distinct values are not collected to the driver.
    """
    categories = (
        melt(df, [], list(columns.values()), "column", "string").dropna().distinct()
    )
    codes = with_row_number(categories, ["column"], ["value"], "position")
    encoded = df
    for name, column in columns.items():
        lookup = codes.where(f"column = '{column}'").selectExpr(
            f"value AS {column}", f"position - 1 AS {name}"
        )
        encoded = encoded.join(lookup, column, "left")
    return encoded.selectExpr(
        *df.columns, *(f"coalesce({name}, -1) AS {name}" for name in columns)
    )


@dataclass(frozen=True)
class TemporalSplit:
    """A train/test split with the latest year held out. The positive rates and weight are None for regression."""

    train: DataFrame
    test: DataFrame
    train_years: list[int]
    test_year: int
    n_train: int
    n_test: int
    positive_rate_all: float | None = None
    positive_rate_test: float | None = None
    positive_weight: float | None = None


def temporal_split(df: DataFrame, spec: ModelSpec) -> TemporalSplit:
    """Split into a test set (latest year) and a training set (earlier years), so no peer group appears in both.

    For classifiers, `positive_weight` balances the positive and negative classes in the training set.
    """
    positives_expr = f"sum({spec.target})" if spec.is_classifier else "0"
    year_counts = sorted(
        df.groupBy("source_year")
        .agg(*aliased_columns(rows="count(*)", positives=positives_expr))
        .collect()
    )
    if len(year_counts) < 2:
        raise ValueError(
            f"{spec.name} needs rows of at least two years, but has {[year[0] for year in year_counts]}"
        )
    *earlier, latest = year_counts
    n_train = sum(year.rows for year in earlier)
    train_positives = sum(year.positives for year in earlier)
    class_balance = {
        "positive_rate_all": (train_positives + latest.positives)
        / (n_train + latest.rows),
        "positive_rate_test": latest.positives / latest.rows,
        "positive_weight": (n_train - train_positives) / max(train_positives, 1),
    }
    return TemporalSplit(
        train=df.where(F.col("source_year") < latest.source_year),
        test=df.where(F.col("source_year") == latest.source_year),
        train_years=[year.source_year for year in earlier],
        test_year=latest.source_year,
        n_train=n_train,
        n_test=latest.rows,
        **(class_balance if spec.is_classifier else {}),
    )

"""Target leakage audit. The payment model excludes volumes and unit costs because their product is the target."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame

from peerlens.marts.providers import PROVIDER_YEAR
from peerlens.ml import models
from peerlens.ml.features import HAS_PAYMENT
from peerlens.ml.metrics import regression_metrics
from peerlens.ml.specs import PAYMENT_MODEL, BoostingParams
from peerlens.operators.combine import union_with_label
from peerlens.session import run_concurrently
from peerlens.sources.scratch import materialize

FEATURE_SETS = {
    "leaky": (
        "provider_total_services",
        "payment_per_beneficiary",
        "payment_per_service",
    ),
    "clean": ("distinct_hcpcs_codes", "service_line_count", "provider_ruca_code"),
}

# A small ensemble is sufficient for three numeric features.
AUDIT_BOOSTING = BoostingParams(
    trees=30,
    learning_rate=0.1,
    row_sampling=1.0,
    feature_sampling=1.0,
    min_leaf_rows=10,
)
AUDIT_DEPTH = 4
TEST_SPLIT_MODULUS = 5


def leakage_audit(
    provider_year: DataFrame, year: int, boosting: BoostingParams = AUDIT_BOOSTING
) -> DataFrame:
    """Fit one year's payments on each feature set and return the holdout R-squared on the log scale.

    Test rows are selected by a hash of the provider ID, so the split is deterministic across runs and retries.
    """
    all_features = [
        name for feature_set in FEATURE_SETS.values() for name in feature_set
    ]
    holdout_expr = (
        f"pmod(xxhash64(rendering_npi, {boosting.seed}), {TEST_SPLIT_MODULUS}) = 0"
    )
    df = materialize(
        provider_year.where(f"source_year = {year} AND {HAS_PAYMENT}")
        .selectExpr(
            *PROVIDER_YEAR,
            PAYMENT_MODEL.target,
            *all_features,
            f"{holdout_expr} AS held_out",
        )
        .dropna(subset=all_features)
    )
    n_train, n_test = df.selectExpr(
        "count_if(NOT held_out)", "count_if(held_out)"
    ).first()
    if not n_train:
        raise ValueError(f"{year} has no complete provider rows to learn from")

    def evaluate(feature_set: tuple[str, ...]) -> DataFrame:
        spec = replace(
            PAYMENT_MODEL, numeric=feature_set, categorical=(), depth=AUDIT_DEPTH
        )
        model = models.fit(spec, df.where("NOT held_out"), n_train, boosting)
        scored = model.transform(df.where("held_out"))
        return regression_metrics(
            scored, [], actual=f"log1p({spec.target})", predicted="prediction"
        ).selectExpr(
            f"{n_train + n_test}L AS n_rows",
            f"{n_train}L AS n_train",
            f"{n_test}L AS n_test",
            "r2",
        )

    results = run_concurrently(
        df.sparkSession,
        [partial(evaluate, feature_set) for feature_set in FEATURE_SETS.values()],
    )
    return union_with_label("feature_set", dict(zip(FEATURE_SETS, results)))

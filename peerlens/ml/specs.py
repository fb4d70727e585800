"""Model specifications: targets, features and hyperparameters."""

from dataclasses import dataclass


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters for the gradient-boosted trees.

    Specialty and state are high-cardinality, so unconstrained trees overfit to individual providers. To prevent this,
    every leaf must contain at least `min_leaf_rows` rows.

    Rows are sampled per partition, so partitioning affects the model. Training rows are partitioned by key, with about
    `rows_per_task` rows per partition, so the same data and hyperparameters produce the same model on any cluster.
    """

    trees: int = 400
    learning_rate: float = 0.05
    row_sampling: float = 0.8
    feature_sampling: float = 0.8
    min_leaf_rows: int = 20
    seed: int = 42
    rows_per_task: int = 100_000


DEFAULT_BOOSTING_PARAMS = BoostingParams()


@dataclass(frozen=True)
class ModelSpec:
    """A model's target and features, its `name` in prediction tables, and its `title` and `metrics` in reports."""

    name: str
    title: str
    target: str
    is_classifier: bool
    depth: int
    numeric: tuple[str, ...]
    categorical: tuple[str, ...] = ()
    metrics: tuple[str, ...] = ()
    label_definition: str | None = None

    @property
    def features(self) -> tuple[str, ...]:
        return (*self.categorical, *self.numeric)


CATEGORICAL_FEATURES = ("provider_specialty", "provider_state", "provider_entity_type")
PRACTICE_FEATURES = (
    "is_participating",
    "provider_ruca_code",
    "distinct_hcpcs_codes",
    "service_line_count",
)

# Probabilities at or above this threshold predict the positive class.
DECISION_CUTOFF = 0.5

# Exclude services, charges and unit costs to avoid target leakage: the payment can be reconstructed from them.
PAYMENT_MODEL = ModelSpec(
    name="model1_payment_regressor",
    title="Model 1: Payment Prediction",
    target="provider_total_payment",
    is_classifier=False,
    depth=6,
    numeric=(
        *PRACTICE_FEATURES,
        "prior_year_payment",
        "prior_year_service_line_count",
        "peer_group_size",
    ),
    categorical=CATEGORICAL_FEATURES,
    metrics=("MAE", "RMSE", "R2"),
)

# The label is derived from a payment rank, so features cover utilization but exclude payments to avoid target leakage.
HIGH_COST_MODEL = ModelSpec(
    name="model2_high_cost_classifier",
    title="Model 2: High-Cost Classification",
    target="is_high_cost_p90",
    is_classifier=True,
    depth=5,
    numeric=(*PRACTICE_FEATURES, "services_per_beneficiary", "peer_group_size"),
    categorical=CATEGORICAL_FEATURES,
    metrics=("PRECISION", "RECALL", "F1", "ROC AUC", "PR AUC"),
    label_definition=(
        "1 if at least 90% of the other providers of the same specialty and year are paid less per beneficiary, "
        "else 0; groups of under 30 providers are not labelled"
    ),
)

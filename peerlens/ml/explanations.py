"""Per-feature score contributions as exact Shapley values for boosted trees (TreeSHAP; Lundberg et al., 2020).

When a feature is excluded, a split on it averages its branches, weighted by their fraction of the training rows.
A leaf's contribution then depends on a row only through the set of features whose path conditions the row fails.
Contributions are therefore precomputed for every such set and looked up per row (Yang, 2021). Only the model is
broadcast, and its size is determined by its hyperparameters.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from functools import cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from peerlens.functions.expressions import literal
from peerlens.marts.providers import PROVIDER_YEAR
from peerlens.ml.boosting.contributions import Tree, look_up
from peerlens.ml.models import with_score
from peerlens.ml.specs import ModelSpec
from peerlens.sources.scratch import create_scratch_dir, scratch_scope


def explain_scores(spec: ModelSpec, model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Return the `contribution`, `base_value` (all features excluded) and prediction for every row and `feature`.

    The base value and a row's contributions sum to the raw model output: log-odds for a classifier, or
    log(1 + payment) for a regressor. Missing values and category codes are attributed to their source feature.
    """
    spark = rows.sparkSession
    n_features = len(spec.features)
    trees, base_value = _build_leaf_tables(spark, spec, model)
    broadcast_trees = spark.sparkContext.broadcast(trees)

    @F.arrow_udf("array<double>")
    def compute_contributions(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for vectors in batches:
            columns = vectors.flatten().to_numpy().reshape(-1, n_features).T.copy()
            contributions = look_up(broadcast_trees.value, columns)
            yield pa.ListArray.from_arrays(
                np.arange(len(vectors) + 1) * n_features, contributions.ravel()
            )

    score_col = "predicted_probability" if spec.is_classifier else "predicted_payment"
    encoded = PipelineModel(model.stages[:-1]).transform(
        with_score(rows, model, score_col)
    )
    explained = encoded.select(
        *PROVIDER_YEAR,
        compute_contributions(vector_to_array("features")).alias("parts"),
        score_col,
    )
    stack_args = ", ".join(
        f"'{name}', parts[{position}]" for position, name in enumerate(spec.features)
    )
    return explained.selectExpr(
        *PROVIDER_YEAR,
        f"stack({n_features}, {stack_args}) AS (feature, contribution)",
        f"{literal(base_value)} AS base_value",
        score_col,
    )


def read_tree_nodes(spark: SparkSession, model: PipelineModel) -> list[dict[int, Row]]:
    """Return each tree's nodes keyed by ID, with the root at 0. Spark ML only exposes them in a saved model."""
    ensemble = model.stages[-1]
    nodes = [{} for _ in ensemble.treeWeights]
    with scratch_scope():
        path = f"{create_scratch_dir(spark)}/trees"
        ensemble.write().session(spark).save(path)
        for tree_id, node in (
            spark.read.parquet(f"{path}/data").select("treeID", "nodeData").collect()
        ):
            nodes[tree_id][node.id] = node
    return nodes


def _build_leaf_tables(
    spark: SparkSession, spec: ModelSpec, model: PipelineModel
) -> tuple[list[Tree], float]:
    """Return the trees with a contribution table in each leaf, and the base value (all features excluded)."""

    def build_subtree(
        nodes: Mapping[int, Row],
        node: Row,
        weight: float,
        cover_ratios: dict[int, float],
    ) -> tuple[Tree, float]:
        if node.leftChild < 0:
            table = np.zeros((2 ** len(cover_ratios), len(spec.features)))
            table[:, list(cover_ratios)] = (
                weight
                * node.prediction
                * _path_shapley_values(list(cover_ratios.values()))
            )
            return table, weight * node.prediction * math.prod(cover_ratios.values())
        feature, split_values, n_categories = node.split
        children = nodes[node.leftChild], nodes[node.rightChild]
        ratio_per_row = cover_ratios.get(feature, 1.0) / sum(
            child.rawCount for child in children
        )
        paths = [
            cover_ratios | {feature: ratio_per_row * child.rawCount}
            for child in children
        ]
        branches, means = zip(
            *(
                build_subtree(nodes, child, weight, path)
                for child, path in zip(children, paths)
            )
        )
        bit = 1 << list(paths[0]).index(feature)
        condition = (
            split_values[0]
            if n_categories < 0
            else np.isin(np.arange(n_categories), split_values)
        )
        return (feature, bit, condition, *branches), sum(means)

    # Spark's GBT classifier uses twice the weighted sum of its trees as the log-odds.
    weights = [
        weight * (2 if spec.is_classifier else 1)
        for weight in model.stages[-1].treeWeights
    ]
    trees = [
        build_subtree(nodes, nodes[0], weight, {})
        for nodes, weight in zip(read_tree_nodes(spark, model), weights)
    ]
    return [tree for tree, _ in trees], math.fsum(mean for _, mean in trees)


def _path_shapley_values(cover_ratios: Sequence[float]) -> np.ndarray:
    """Compute Shapley values for a leaf with value 1: one row per set of off-path features, one column per feature.

    An excluded feature scales the probability of reaching the leaf by its cover ratio (the fraction of training rows
    its splits keep on the path). An included feature scales it by 1 if the row follows the path, and by 0 otherwise.
    """
    reach_probs = reduce(
        np.kron,
        ([[ratio, 1], [ratio, 0]] for ratio in reversed(cover_ratios)),
        np.ones((1, 1)),
    )
    return reach_probs @ _shapley_weights(len(cover_ratios))


@cache
def _shapley_weights(n: int) -> np.ndarray:
    """Return the signed weight of each feature coalition, indexed by bitmask, in each feature's Shapley value."""
    weights = np.zeros((2**n, n))
    for coalition, feature in np.ndindex(*weights.shape):
        is_member = coalition >> feature & 1
        weights[coalition, feature] = (1 if is_member else -1) / (
            n * math.comb(n - 1, coalition.bit_count() - is_member)
        )
    return weights

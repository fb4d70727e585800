"""Test Shapley values against their exact definition over all feature subsets."""

import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from peerlens.ml.boosting.contributions import look_up
from peerlens.ml.features import FEATURE_SOURCES
from peerlens.plans.derived import MaterializedTotals


@pytest.fixture(scope="module")
def provider_year(spark, data_dir):
    return MaterializedTotals(
        spark, data_dir, FEATURE_SOURCES
    ).provider_year.withColumn("is_participating", F.lit(True))


def expected_prediction(nodes, node, vector, known_features):
    if node.leftChild < 0:
        return node.prediction
    feature, split_values, n_categories = node.split
    children = nodes[node.leftChild], nodes[node.rightChild]
    if feature in known_features:
        goes_left = (
            vector[feature] <= split_values[0]
            if n_categories < 0
            else vector[feature] in split_values
        )
        return expected_prediction(
            nodes, children[not goes_left], vector, known_features
        )
    return (
        sum(
            expected_prediction(nodes, child, vector, known_features) * child.rawCount
            for child in children
        )
        / node.rawCount
    )


def test_lookup_deduplicates_rows_with_identical_split_decisions():
    n_splits, lookup_sizes = 70, []

    class SpyArray(np.ndarray):
        def take(self, indices, axis):
            lookup_sizes.append(len(indices))
            return np.asarray(self).take(indices, axis)

    def build_tree(depth):
        leaf = np.array([[float(depth)], [0.0]]).view(SpyArray)
        return (
            leaf
            if depth == n_splits
            else (0, 1, depth + 0.5, leaf, build_tree(depth + 1))
        )

    columns = np.tile(np.arange(n_splits + 1.0), (1, 100))
    assert np.array_equal(look_up([build_tree(0)], columns), columns.T)
    assert set(lookup_sizes) == {n_splits + 1}

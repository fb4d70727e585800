"""Tests for generic operators against brute-force results, using synthetic groups with ties, nulls and a null key."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from peerlens.operators.hot_groups import (
    GROUP_LIMIT_SETTING,
    MAX_LISTED_KEYS,
    with_running_totals,
)
from peerlens.operators.order_statistics import (
    group_quantiles,
    robust_statistics,
    with_ranks,
)
from peerlens.operators.panel import latest_non_null, with_calendar_growth, with_change
from peerlens.operators.reconcile import reconcile
from peerlens.operators.summaries import (
    box_statistics,
    correlations,
    describe,
    histogram,
)
from peerlens.session import using_settings
from tests.builders import make_df
from tests.compare import assert_same_rows

QUANTILE_LEVELS = {"p0": 0.0, "p25": 0.25, "p50": 0.5, "p90": 0.9, "p100": 1.0}
draw = random.Random(7)
SAMPLE_GROUPS = {
    "spread": [draw.lognormvariate(0, 3) * draw.choice([-1, 1]) for _ in range(200)],
    "mostly tied": [4.1] * 150 + [draw.random() * 8 for _ in range(31)] + [None] * 5,
    "narrow": [1 + i * 2**-50 for i in range(64)],
    "around zero": [i * 1e-5 for i in range(-40, 9)] + [-0.0] * 5,
    "empty": [None] * 25,
    "small": [1.0, 2.0, 4.0, 10.0, None],
    "single": [3.0],
    None: [float(draw.randrange(9)) for _ in range(60)],
}
NON_NULL_VALUES = {
    key: np.array([value for value in values if value is not None])
    for key, values in SAMPLE_GROUPS.items()
}


@pytest.fixture
def rows(spark):
    return make_df(
        spark,
        [(key, value) for key, values in SAMPLE_GROUPS.items() for value in values],
        "key string, x double",
    )


def compute_quantiles_and_mad(values):
    if not len(values):
        return [None] * (len(QUANTILE_LEVELS) + 1)
    return [
        *np.quantile(values, list(QUANTILE_LEVELS.values())).tolist(),
        float(np.median(abs(values - np.median(values)))),
    ]


def test_quantiles(rows, any_group_size):
    expected = [
        (key, *compute_quantiles_and_mad(values)[:-1])
        for key, values in NON_NULL_VALUES.items()
        if len(values)
    ]
    assert_same_rows(
        group_quantiles(rows, ["key"], "x", QUANTILE_LEVELS).collect(), expected
    )


def test_robust_statistics(rows, any_group_size):
    expected = [
        (key, len(SAMPLE_GROUPS[key]), *compute_quantiles_and_mad(values))
        for key, values in NON_NULL_VALUES.items()
    ]
    assert_same_rows(
        robust_statistics(rows, ["key"], ["x"], QUANTILE_LEVELS).collect(), expected
    )


def test_ranks_count_strictly_smaller_values_with_nulls_last(rows, any_group_size):
    expected = [
        (
            key,
            x,
            len(values),
            (
                len(NON_NULL_VALUES[key])
                if x is None
                else int((NON_NULL_VALUES[key] < x).sum())
            ),
        )
        for key, values in SAMPLE_GROUPS.items()
        for x in values
    ]
    assert_same_rows(
        with_ranks(rows, ["key"], ["x"])
        .select("key", "x", "group_size", "x_below")
        .collect(),
        expected,
    )


def test_mad_is_exact_for_hot_groups_of_varying_size(spark):
    rng = random.Random(11)
    groups = {
        size * 10
        + variant: [float(rng.randrange(upper_bound) ** power) for _ in range(size)]
        for size in range(1, 70)
        for variant, (upper_bound, power) in enumerate(
            [(2, 1), (6, 1), (1000, 1), (30, 4)]
        )
    }
    groups |= {-key: [-value for value in values] for key, values in groups.items()}
    df = make_df(
        spark,
        [(key, value) for key, values in groups.items() for value in values],
        "key int, x double",
    )
    with using_settings(spark, {GROUP_LIMIT_SETTING: "0"}):
        result = robust_statistics(df, ["key"], ["x"], QUANTILE_LEVELS).collect()
    assert len(groups) > MAX_LISTED_KEYS
    assert_same_rows(
        result,
        [
            (key, len(values), *compute_quantiles_and_mad(np.array(values)))
            for key, values in groups.items()
        ],
    )


def test_ranking_splits_skewed_value_across_partitions(spark, hot_groups):
    df = spark.range(6000).selectExpr(
        "id", "'all' AS key", "if(id % 3 = 0, -1D, id) AS x"
    )
    with using_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        ranked_rows = (
            with_ranks(df, ["key"], ["x"], QUANTILE_LEVELS)
            .withColumn("task", F.spark_partition_id())
            .collect()
        )
    assert {
        (row.x_below, row.group_size, row.x_p25) for row in ranked_rows if row.x < 0
    } == {(0, 6000, -1)}
    assert max(Counter(row.task for row in ranked_rows).values()) < 6000 / 4


@pytest.mark.parametrize("keys", [[], ["parity"]])
def test_running_totals(spark, any_group_size, keys):
    df = spark.range(100).selectExpr("id", "id % 2 AS parity")
    totals_df = with_running_totals(df, keys, [F.desc("id")], ["id"]).select(
        "id", "running_id", "total_id"
    )
    step = 2 if keys else 1
    assert_same_rows(
        totals_df.collect(),
        [
            (n, sum(range(n, 100, step)), sum(range(n % step, 100, step)))
            for n in range(100)
        ],
    )


def test_change_spans_missing_years_but_calendar_growth_does_not(spark):
    panel_df = make_df(
        spark,
        [("a", 2018, 0), ("a", 2019, 100), ("a", 2021, 150), ("a", 2022, 75)],
        "id string, year int, x int",
    )
    result_df = with_calendar_growth(
        with_change(panel_df, ["id"], "year", {"x": "x"}),
        ["id"],
        "year",
        {"growth": "x"},
    )
    assert_same_rows(
        result_df.drop("id", "x").collect(),
        [
            (2018, None, None, None),
            (2019, 100, None, None),
            (2021, 50, 0.5, None),
            (2022, -75, -0.5, -0.5),
        ],
    )


def test_latest_non_null_skips_nulls(spark):
    history_df = make_df(
        spark, [(1, "a"), (2, "b"), (3, None)], "year int, name string"
    )
    assert history_df.selectExpr(latest_non_null("name", "year")).first()[0] == "b"


def test_histogram_keeps_empty_bins_and_includes_max_in_last_bin(spark):
    df = make_df(spark, [[0.0], [1.0], [8.0], [None]], "x double")
    assert_same_rows(
        histogram(df, "x", 4).collect(),
        [(0, 0.0, 2.0, 2), (1, 2.0, 4.0, 0), (2, 4.0, 6.0, 0), (3, 6.0, 8.0, 1)],
    )
    assert_same_rows(
        histogram(df, "x", 3, logarithmic=True).collect(),
        [(0, 1.0, 2.0, 1), (1, 2.0, 4.0, 0), (2, 4.0, 8.0, 1)],
    )
    assert histogram(df.where("x = 1"), "x", 4).isEmpty()


def test_describe_breaks_mode_ties_by_smallest_value_and_keeps_all_null_columns(spark):
    df = make_df(
        spark,
        [("b", None, 2.0, None), ("a", None, None, None)],
        "c string, no_c string, x double, no_x double",
    )
    assert_same_rows(
        describe(df, ["c", "no_c"], ["x", "no_x"]).collect(),
        [
            ("c", 2, 2, "a", 1, *[None] * 7),
            ("x", 1, None, None, None, 2.0, None, 2.0, 2.0, 2.0, 2.0, 2.0),
            ("no_c", 0, *[None] * 10),
            ("no_x", 0, *[None] * 10),
        ],
    )


def test_correlations_drop_nulls_pairwise_and_handle_constant_columns(spark):
    values = [
        (1.0, 6.0, 0.1, None),
        (2.0, 4.0, 0.1, None),
        (3.0, 2.0, 0.1, None),
        (9.0, None, None, None),
    ]
    matrix_df = correlations(
        make_df(spark, values, "a double, b double, flat double, gone double"),
        ["a", "b", "flat", "gone"],
    )
    assert matrix_df.count() == 16
    assert_same_rows(
        matrix_df.where("feature_b = 'a'").drop("feature_b").collect(),
        [("a", 4, 1.0), ("b", 3, -1.0), ("flat", 3, None), ("gone", 0, None)],
    )


def test_box_plot_whiskers_are_clamped_to_quartiles(spark):
    df = make_df(
        spark, [("g", x) for x in (1.0, 1.0, 1.0, 101.0)], "key string, x double"
    )
    assert_same_rows(
        box_statistics(df, ["key"], "x").collect(),
        [("g", 4, 1.0, 1.0, 1.0, 26.0, 26.0, 1)],
    )


def test_reconcile_tolerates_rounding_but_not_missing_values(spark):
    expected = {"near": 10.0, "far": 10.0, "huge": 1e12, "both null": None, "lost": 0.0}
    exported = {
        "near": 11.0,
        "far": 11.01,
        "huge": 1e12 + 900,
        "both null": None,
        "extra": 0.0,
    }
    input_dfs = (
        make_df(spark, values.items(), "name string, value double")
        for values in (expected, exported)
    )
    result = reconcile(*input_dfs, ["name"], "1D").collect()
    assert {row.name for row in result if row.passed} == {"near", "huge", "both null"}
    assert len(result) == 6 and not any(row.all_passed for row in result)

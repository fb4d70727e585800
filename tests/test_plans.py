"""Tests for physical plan properties that the jobs rely on at scale."""

import re

import pytest

from peerlens.catalog import all_queries
from peerlens.marts.providers import provider_totals
from peerlens.plans.derived import LazyTables
from peerlens.session import using_settings
from peerlens.sources.scratch import materialize
from peerlens.star.evaluation import with_dimension


@pytest.fixture
def plan_of(spark, data_dir, capsys):
    def explain(query):
        (
            all_queries()[query](spark, data_dir) if isinstance(query, str) else query
        ).explain("formatted")
        return capsys.readouterr().out

    return explain


def parse_operator_names(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def parse_scanned_columns(plan):
    schemas = re.findall(r"ReadSchema: struct<(.*)>", plan)
    return {
        field.partition(":")[0] for schema in schemas for field in schema.split(",")
    }


def test_cleaning_is_projection_only(spark, data_dir, plan_of):
    assert set(
        parse_operator_names(plan_of(LazyTables(spark, data_dir).service_lines))
    ) <= {"Scan", "ColumnarToRow", "Project"}


def test_unused_provider_columns_are_pruned(plan_of):
    plan = plan_of("dim_geography")
    assert {
        name
        for name in parse_scanned_columns(plan)
        if not name.startswith(("state_", "census_"))
    } == {
        "rndrng_npi",
        "rndrng_prvdr_state_abrvtn",
        "source_year",
    }
    assert "Window" not in parse_operator_names(plan)


def test_year_filter_is_pushed_down_to_scan(plan_of):
    assert "EqualTo(source_year,2023)" in plan_of("top_groups")


def test_non_skewed_peer_groups_are_benchmarked_in_one_shuffle(plan_of):
    assert parse_operator_names(plan_of("provider_benchmark")).count("Exchange") == 1


def test_top_n_limit_is_applied_before_shuffle(plan_of):
    assert re.search(
        r"row_number\(\), 10, Partial", plan_of("report_provider_procedure_mix")
    )


@pytest.mark.parametrize(
    "query",
    [
        "measures_by_selection",
        "report_overview",
        "threshold_sweep",
        "feature_correlations",
    ],
)
def test_plan_has_no_cartesian_or_nested_loop_joins_or_python_udfs(plan_of, query):
    assert not re.search(
        "Cartesian|NestedLoop|Python|Pandas|Arrow",
        " ".join(parse_operator_names(plan_of(query))),
    )


def test_provider_dimension_join_splits_skewed_partition(spark, plan_of):
    lines_df = spark.range(0, 60_000, 1, 8).selectExpr(
        "string(if(id % 3 = 0, id, 0)) rendering_npi", "rand(1) AS amount"
    )
    star = {
        "dim_provider": spark.range(60_000).selectExpr(
            "string(id) AS rendering_npi", "'x' AS provider_name"
        )
    }
    skew_join_settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
    }
    with using_settings(spark, skew_join_settings):
        joined_df = with_dimension(
            lines_df, star, "dim_provider", ["provider_name"], skewed=True
        )
        totals_df = joined_df.groupBy("provider_name").sum("amount")
        totals_df.collect()
    assert "skew=true" in plan_of(totals_df)


def test_stale_providers_are_selected_by_broadcast_join_before_aggregation(
    spark, data_dir, plan_of
):
    stale_keys_df = materialize(
        spark.range(1).selectExpr("'1' AS rendering_npi", "2023 AS source_year")
    )
    operators = parse_operator_names(
        plan_of(
            provider_totals(
                LazyTables(spark, data_dir).service_lines, only=stale_keys_df
            )
        )
    )
    assert operators.index("BroadcastHashJoin") < operators.index("HashAggregate")

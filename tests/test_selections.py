"""Tests for selections and bitmap counts against Python sets, using a synthetic star schema with 5,000 providers."""

import random
from collections import defaultdict

import pytest

from peerlens.operators.rollups import MEMBERS_PER_BLOCK, with_bitmap_positions
from peerlens.session import using_settings
from peerlens.sources.scratch import materialize
from peerlens.star.evaluation import evaluate, evaluate_grains, evaluate_selections
from peerlens.star.selections import selections_from_filters, with_selection_ids
from tests.builders import make_df
from tests.compare import assert_same_rows, assert_same_table
from tests.watch import collect_operator_row_counts

YEARS = [2021, 2022, 2023]
SPECIALTIES = ["Allergy", "it's=odd", "", None]
STATES = ["CA", "NV", "XX", None]
FACT_SCHEMA = (
    "rendering_npi string, source_year int, provider_specialty string, provider_state string, "
    "provider_total_payment double, is_high_cost_outlier boolean, robust_z_payment_per_beneficiary double"
)


@pytest.fixture(scope="module")
def facts():
    """Return provider-year rows as dicts. Specialty and state rarely change, and a few providers share each name."""
    rng, rows = random.Random(1), []
    for npi in range(5000):
        default_attributes = rng.choice(SPECIALTIES), rng.choice(STATES)
        for year in rng.sample(YEARS, rng.randint(1, 3)):
            specialty, state = (
                default_attributes
                if rng.random() < 0.97
                else (rng.choice(SPECIALTIES), rng.choice(STATES))
            )
            metrics = (
                rng.choice([None, 1.0, 7.0]),
                rng.choice([True, False, False, None]),
                rng.choice([None, 2.0, 3.0]),
            )
            columns = [field.split()[0] for field in FACT_SCHEMA.split(", ")] + [
                "provider_name",
                "state_code",
            ]
            state_code = state if state in ("CA", "NV") else None
            rows.append(
                dict(
                    zip(
                        columns,
                        (
                            str(npi),
                            year,
                            specialty,
                            state,
                            *metrics,
                            f"name{npi % 2000}",
                            state_code,
                        ),
                    )
                )
            )
    return rows


@pytest.fixture(scope="module")
def star(spark, facts):
    names_by_npi = {row["rendering_npi"]: row["provider_name"] for row in facts}
    return {
        "fact_provider_year": materialize(make_df(spark, facts, FACT_SCHEMA)),
        "dim_provider": make_df(
            spark, names_by_npi.items(), "rendering_npi string, provider_name string"
        ),
        "dim_geography": make_df(spark, [["CA"], ["NV"]], "state_code string"),
    }


@pytest.fixture
def several_blocks_per_shard(spark):
    with using_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


def generate_random_selections(count):
    rng = random.Random(count)
    values_by_column = {
        "source_year": [*YEARS, 1999, None],
        "provider_specialty": [*SPECIALTIES, "allergy"],
        "state_code": STATES,
        "provider_name": [f"name{n}" for n in range(10)],
    }
    return {
        selection_id: {
            column: rng.choices(values, k=rng.choice([0, 0, 0, 1, 2, 4]))
            for column, values in values_by_column.items()
        }
        for selection_id in range(count)
    }


def kept(facts, filters):
    for column, values in filters.items():
        facts = (
            [row for row in facts if row[column] is not None and row[column] in values]
            if values
            else facts
        )
    return facts


def compute_expected_counts(rows):
    outlier_npis = {row["rendering_npi"] for row in rows if row["is_high_cost_outlier"]}
    return len(rows), len({row["rendering_npi"] for row in rows}), len(outlier_npis)


def test_many_selections_return_exact_counts_in_one_scan(
    spark, star, facts, several_blocks_per_shard
):
    filters_by_id = generate_random_selections(1000)
    measures = ["provider_years", "provider_count", "high_cost_provider_count"]
    result_df = evaluate_selections(
        star, measures, selections_from_filters(spark, filters_by_id)
    )
    expected = [
        (selection_id, *compute_expected_counts(kept(facts, filters)))
        for selection_id, filters in filters_by_id.items()
    ]
    operator_row_counts = collect_operator_row_counts(result_df)
    assert_same_rows(result_df.collect(), expected)
    assert [
        row_count for name, row_count in operator_row_counts if name == "FileSourceScan"
    ] == [len(facts)]
    assert (
        max(row_count or 0 for _, row_count in operator_row_counts)
        < sum(row[1] for row in expected) / 10
    )


def test_selection_values_are_not_inlined_in_plan(spark, star):
    selections_df = materialize(
        selections_from_filters(spark, {1: {"provider_specialty": ["Allergy"]}})
    )
    plan = (
        evaluate_selections(star, ["provider_count"], selections_df)
        ._jdf.queryExecution()
        .optimizedPlan()
    )
    assert "Allergy" not in plan.toString()


def test_selection_results_match_equivalent_filters(spark, star):
    measures = [
        "total_payments",
        "payment_per_provider",
        "avg_robust_z",
        "current_year",
        "methodology_disclaimer",
    ]
    filters_by_id = {
        1: {"source_year": ["2021", "x"], "is_high_cost_outlier": [True]},
        2: {"provider_name": ["name7"]},
    }
    result_df = evaluate_selections(
        star,
        measures,
        selections_from_filters(spark, filters_by_id),
        ["provider_specialty"],
    )
    for selection_id, filters in {
        **filters_by_id,
        1: {**filters_by_id[1], "source_year": [2021]},
    }.items():
        expected_df = evaluate(star, measures, ["provider_specialty"], filters)
        assert_same_table(
            result_df.where(f"selection_id = {selection_id}").drop("selection_id"),
            expected_df,
        )


def test_rows_appear_once_per_matching_selection(spark, facts):
    filters_by_id = generate_random_selections(200)
    sample_rows = facts[:40] + facts[:3]
    df = make_df(
        spark, sample_rows, f"{FACT_SCHEMA}, provider_name string, state_code string"
    )
    matched_df = with_selection_ids(df, selections_from_filters(spark, filters_by_id))
    expected = [
        (selection_id, *row.values())
        for selection_id, filters in filters_by_id.items()
        for row in kept(sample_rows, filters)
    ]
    assert_same_rows(matched_df.collect(), expected)


def test_subtotals_count_distinct_providers(star, facts, several_blocks_per_shard):
    group_cols = ["source_year", "provider_specialty"]
    grains = {
        "both": group_cols,
        "year": group_cols[:1],
        "specialty": group_cols[1:],
        "all": [],
    }
    groups = defaultdict(list)
    for row in facts:
        for grain, grouping_set in grains.items():
            groups[
                grain,
                *(
                    row[column] if column in grouping_set else None
                    for column in group_cols
                ),
            ].append(row)
    result_df = evaluate_grains(
        star, ["provider_years", "provider_count", "high_cost_provider_count"], grains
    )
    assert_same_rows(
        result_df.collect(),
        [
            (*group_key, *compute_expected_counts(rows))
            for group_key, rows in groups.items()
        ],
    )


def test_bitmap_positions_are_dense_and_order_independent_with_one_shuffle(
    star, several_blocks_per_shard
):
    def compute_positions(df):
        indexed_df = with_bitmap_positions(df, "rendering_npi", ["provider_specialty"])
        return indexed_df.selectExpr(
            "rendering_npi", "_shard", f"_block * {MEMBERS_PER_BLOCK} + _bit"
        )

    positions_df = compute_positions(star["fact_provider_year"])
    assert [name for name, _ in collect_operator_row_counts(positions_df)].count(
        "ShuffleExchange"
    ) == 1
    positions = set(positions_df.collect())
    assert len(positions) == 5000 and positions == set(
        compute_positions(star["fact_provider_year"].repartition(3)).collect()
    )
    for shard in (0, 1):
        shard_positions = sorted(
            position for _, row_shard, position in positions if row_shard == shard
        )
        assert shard_positions == list(range(len(shard_positions)))

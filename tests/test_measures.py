"""Tests for filter propagation and grouping of measures, using a synthetic star schema with three providers."""

import pytest

from peerlens.plans.derived import MaterializedTotals
from peerlens.star.evaluation import evaluate, evaluate_grains, evaluate_selections
from peerlens.star.selections import selections_from_filters
from tests.builders import make_raw_line, write_input
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def star(spark, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("star")
    lines = [
        *(
            make_raw_line("stays", year, payment)
            for year, payment in [(2021, 5), (2022, 10), (2023, 30)]
        ),
        *(
            make_raw_line("skips", year, 1, rndrng_prvdr_state_abrvtn="NV")
            for year in (2021, 2023)
        ),
        make_raw_line("abroad", 2023, 2, rndrng_prvdr_state_abrvtn="XX", hcpcs_cd="J1"),
    ]
    write_input(input_dir, "raw_service_lines", lines)
    write_input(
        input_dir,
        "state_regions",
        [("CA", "Caland", "West", "Coast"), ("NV", "Nevland", "West", "Hills")],
    )
    return MaterializedTotals(spark, str(input_dir), ["provider_name"])


def test_filter_applies_only_to_related_fact_tables(star):
    measures = [
        "total_payments",
        "state_payments",
        "specialty_payments",
        "procedure_payments",
    ]
    filters = {"state_code": ["NV"], "hcpcs_code": ["99213"]}
    assert evaluate(star, measures, filters=filters).first() == (40, 40, 980, 940)


def test_unmapped_states_group_under_null_and_match_no_filter(star):
    assert_same_rows(
        evaluate(star, ["total_payments"], ["census_region"]).collect(),
        [("West", 940.0), (None, 40.0)],
    )
    assert evaluate(
        star, ["total_payments", "provider_count"], filters={"state_code": ["XX"]}
    ).first() == (None, 0)


def test_provider_count_is_distinct_and_yearly_counts_are_additive(star):
    result_df = evaluate_grains(
        star,
        ["provider_count", "specialty_provider_count"],
        {"year": ["source_year"], "all": []},
    )
    assert result_df.where("grain = 'all'").first() == ("all", None, 3, 6)


@pytest.mark.parametrize(
    ("measures", "by", "filters", "message"),
    [
        (
            ["total_payments", "specialty_payments"],
            ["state_name"],
            None,
            "not related to state_name",
        ),
        (["payment_model_mae"], ["source_year"], None, "not related to source_year"),
        (["profit"], [], None, "unknown measure"),
        (["total_payments"], [], {"stat": ["CA"]}, "unknown attribute"),
        ([], [], None, "at least one measure"),
    ],
)
def test_rejects_invalid_requests(star, measures, by, filters, message):
    with pytest.raises(ValueError, match=message):
        evaluate(star, measures, by, filters)


def test_yoy_growth_uses_filtered_out_prior_year_and_is_null_after_gap(star):
    measures = ["total_payments", "yoy_payment_pct_change"]
    assert_same_rows(
        evaluate(
            star, measures, ["state_code"], {"source_year": [2021, 2023]}
        ).collect(),
        [("CA", 700.0, 2.0), ("NV", 40.0, None), (None, 40.0, None)],
    )


@pytest.mark.parametrize("count", [0, 1000])
def test_evaluates_zero_or_many_selections(spark, star, count):
    selections_df = selections_from_filters(
        spark, {n: {"source_year": [2020 + n % 4]} for n in range(count)}
    )
    counts_df = evaluate_selections(star, ["provider_count"], selections_df)
    assert_same_rows(
        counts_df.collect(), [(n, [0, 2, 1, 3][n % 4]) for n in range(count)]
    )


def test_yoy_growth_is_computed_per_subtotal(star):
    # Payments for 2021-2023 are 100, 200, 600 in CA and 20, missing, 20 in NV. An unmapped state has 40 in 2023.
    grains = {
        "all": [],
        "region": ["census_region"],
        "state": ["census_region", "state_name"],
        "year": ["source_year"],
    }
    measures = [
        "current_year",
        "total_payments",
        "yoy_payment_pct_change",
        "yoy_services_pct_change",
    ]
    expected = [
        ("all", None, None, None, 2023, 980.0, 460 / 200, 2.0),
        ("region", "West", None, None, 2023, 940.0, 420 / 200, 1.0),
        ("region", None, None, None, 2023, 40.0, None, None),
        ("state", "West", "Caland", None, 2023, 900.0, 2.0, 0.0),
        ("state", "West", "Nevland", None, 2023, 40.0, None, None),
        ("state", None, None, None, 2023, 40.0, None, None),
        ("year", None, None, 2021, 2021, 120.0, None, None),
        ("year", None, None, 2022, 2022, 200.0, 80 / 120, -0.5),
        ("year", None, None, 2023, 2023, 660.0, 460 / 200, 2.0),
    ]
    assert_same_rows(evaluate_grains(star, measures, grains).collect(), expected)


def test_selection_yoy_growth_includes_states_missing_from_selected_year(spark, star):
    filters_by_id = {
        1: {"source_year": [2022]},
        2: {"source_year": [2022], "state_code": ["CA"]},
        3: {"source_year": [1]},
    }
    growth_df = evaluate_selections(
        star,
        ["provider_count", "yoy_payment_pct_change"],
        selections_from_filters(spark, filters_by_id),
    )
    assert_same_rows(growth_df.collect(), [(1, 1, 80 / 120), (2, 1, 1.0), (3, 0, None)])

"""Test queries on two small synthetic datasets against hand-calculated results."""

import pytest

from peerlens.catalog import all_queries
from peerlens.quality.invariants import warehouse_invariants
from tests.builders import (
    LandedFile,
    make_df,
    make_peer_group,
    make_raw_line,
    write_input,
    write_landed_files,
)
from tests.compare import assert_same_rows

QUERIES = all_queries()
PROVIDER_ATTRIBUTES = {
    "A": ("Ames", "Cardiology", "CA"),
    "B": ("Abel", "Cardiology", "NV"),
    "C": ("Cole", "Allergy", "XX"),
    "D": (None, None, ""),
    "E": ("East", "Cardiology", "CA"),
}
STATES = [("CA", "Caland", "West", "Coast"), ("NV", "Nevland", "Hills", "Desert")]
EVERYTHING, SOMETHING, NOTHING, TWO_YEARS = (
    f"selection_id = {number}" for number in range(1, 5)
)
SELECTIONS = [
    (1, None, [], None, [], None, None),
    (2, [2023], ["Cardiology"], ["CA"], ["Hills"], ["Abel", "Cole"], ["X", "X", None]),
    (3, None, ["cardiology"], ["XX"], ["West "], [None], ["Z"]),
    (4, [2021, 2023], ["Cardiology"], None, None, None, None),
]


def line(npi, year, code, price, services, beneficiaries=20, **overrides):
    attributes = dict(
        zip(
            [
                "rndrng_prvdr_last_org_name",
                "rndrng_prvdr_type",
                "rndrng_prvdr_state_abrvtn",
            ],
            PROVIDER_ATTRIBUTES[npi],
        )
    )
    return make_raw_line(
        npi,
        year,
        price,
        hcpcs_cd=code,
        tot_srvcs=str(services),
        tot_benes=str(beneficiaries),
        **attributes | overrides,
    )


def make_query_runner(spark, input_dir):
    write_input(input_dir, "state_regions", STATES)
    write_input(input_dir, "slicer_selections", SELECTIONS)

    def run_query(name, where="true"):
        return (
            QUERIES[name](spark, str(input_dir))
            .where(where)
            .drop("methodology_disclaimer")
            .collect()
        )

    return run_query


@pytest.fixture(scope="module")
def five_providers(spark, tmp_path_factory):
    """Return a query runner over five providers that cover edge cases.

    A has no 2022 data and conflicting attributes in 2023. C's state is missing from the lookup table,
    D has no attributes, and E has zero payments.
    """
    input_dir = tmp_path_factory.mktemp("five")
    conflicting_attributes = {
        "rndrng_prvdr_last_org_name": "Abel",
        "rndrng_prvdr_type": "Oncology",
        "rndrng_prvdr_state_abrvtn": "NV",
        "rndrng_prvdr_ruca": None,
        "rndrng_prvdr_mdcr_prtcptg_ind": "N",
    }
    lines = [
        line("A", 2021, "X", 10, 10),
        line("B", 2022, "X", 20, 10),
        line("C", 2022, "Y", 5, 40),
        line("A", 2023, "X", 10, 20),
        line("A", 2023, "J", 40, 2.5, 10, hcpcs_drug_ind="Y", **conflicting_attributes),
        line("B", 2023, "X", 30, 10, 30, hcpcs_desc="Checkup"),
        line("C", 2023, "X", 50, 8),
        line("D", 2023, "Y", 25, 40),
        line("E", 2023, "X", 0, 10),
    ]
    write_input(input_dir, "raw_service_lines", lines)
    write_landed_files(
        input_dir,
        LandedFile(1, "2022.csv", [line("B", 2022, "X", 20.05, 10)], year=2022),
    )
    forecasts = [
        ("A", 2021, 130.0),
        ("B", 2022, 200.0),
        ("C", 2022, 200.0),
        *[("A", 2023, 310.0)] * 2,
    ]
    write_input(
        input_dir,
        "payment_forecasts",
        [*forecasts, ("B", 2023, 270.0), ("C", 2023, None), ("E", 2023, 1.0)],
    )
    write_input(input_dir, "high_cost_scores", [("A", 2023, 0.9)])
    return make_query_runner(spark, input_dir)


@pytest.fixture(scope="module")
def thirty_peers(spark, tmp_path_factory):
    """Return a query runner over a peer group of 30 providers.

    Costs are all 7 in 2021, 1 to 30 in 2022, and 1 to 29 plus an outlier of 1000 in 2023.
    A correction file for 2023 changes the cost of 1 to 2000.
    """
    input_dir = tmp_path_factory.mktemp("thirty")
    lines = [
        *make_peer_group([7] * 30, year=2021),
        *make_peer_group(range(1, 31), year=2022),
        *make_peer_group([*range(1, 30), 1000]),
    ]
    write_input(input_dir, "raw_service_lines", lines)
    write_landed_files(
        input_dir,
        LandedFile(1, "2023.csv", make_peer_group([2000, *range(2, 30), 1000])),
    )
    scores = [
        (0, 0.2),
        (1, 0.5),
        (2, 0.1),
        (3, 0.7),
        (27, 0.4),
        (28, 0.5),
        (29, 0.9),
        (29, 0.9),
    ]
    scores_2021 = [("Cardiology-0", 2021, 0.1), ("Cardiology-1", 2021, 0.1)]
    write_input(
        input_dir,
        "high_cost_scores",
        [*scores_2021, *((f"Cardiology-{n}", 2023, score) for n, score in scores)],
    )
    write_input(
        input_dir,
        "payment_forecasts",
        [("Cardiology-0", 2023, 30.0), ("Cardiology-2", 2023, 50.0)],
    )
    return make_query_runner(spark, input_dir)


def assert_rows_match(actual, expected):
    """Assert that rows match, casting ints to floats so expected values can be written as either."""

    def cast_ints_to_float(rows):
        return [
            [float(value) if type(value) is int else value for value in row]
            for row in rows
        ]

    assert_same_rows(cast_ints_to_float(actual), cast_ints_to_float(expected))


def test_provider_year_uses_min_attributes_and_unrounded_services_for_payment(
    five_providers,
):
    attributes = ("Abel", "Individual", "Cardiology", "CA", None, 1, None, False)
    totals = (2, 2, 30, 23, 20 * 10 + 2.5 * 40, 23 * 40, 23 * 16)
    expected = (
        "A",
        2023,
        *attributes,
        *totals,
        25,
        300 / 23,
        23 / 30,
        10,
        300 / 368,
        1,
        200,
        2,
        13,
        1.3,
    )
    assert_rows_match(
        five_providers("provider_year", "rendering_npi = 'A' AND source_year = 2023"),
        [expected],
    )


def test_specialty_year(five_providers):
    expected = [
        ("Cardiology", 2021, 1, 20, 10, 100, 5, 5, 10, 100, 10, 1, None, None),
        ("Cardiology", 2022, 1, 20, 10, 200, 10, 10, 20, 200, 10, 0.5, 100, 1),
        (
            "Cardiology",
            2023,
            3,
            80,
            43,
            600,
            20 / 3,
            10,
            300 / 23,
            200,
            43 / 3,
            0.6,
            400,
            2,
        ),
        ("Allergy", 2022, 1, 20, 40, 200, 10, 10, 5, 200, 40, 0.5, None, None),
        ("Allergy", 2023, 1, 20, 8, 400, 20, 20, 50, 400, 8, 0.4, 200, 1),
    ]
    assert_rows_match(five_providers("specialty_year"), expected)


def test_state_year(five_providers):
    expected = [
        ("CA", 2021, 1, 20, 10, 100, 100, 5, 1, None, None),
        ("CA", 2023, 2, 50, 33, 300, 150, 6, 0.3, 200, 2),
        ("NV", 2022, 1, 20, 10, 200, 200, 10, 0.5, None, None),
        ("NV", 2023, 1, 30, 10, 300, 300, 10, 0.3, 100, 0.5),
        ("XX", 2022, 1, 20, 40, 200, 200, 10, 0.5, None, None),
        ("XX", 2023, 1, 20, 8, 400, 400, 20, 0.4, 200, 1),
    ]
    assert_rows_match(five_providers("state_year"), expected)


def test_procedure_year(five_providers):
    expected = [
        ("X", "Visit", False, 2021, 1, 10, 20, 100, 10, 10, None, None),
        ("X", "Visit", False, 2022, 1, 10, 20, 200, 20, 20, 100, 1),
        ("X", "Checkup", False, 2023, 4, 48, 90, 900, 22.5, 20, 700, 3.5),
        ("Y", "Visit", False, 2022, 1, 40, 20, 200, 5, 5, None, None),
        ("Y", "Visit", False, 2023, 1, 40, 20, 1000, 25, 25, 800, 4),
        ("J", "Visit", True, 2023, 1, 3, 10, 100, 40, 40, None, None),
    ]
    assert_rows_match(five_providers("procedure_year"), expected)


def test_procedure_specialty_mix_uses_line_level_specialty(five_providers):
    expected = [
        ("X", "Cardiology", 2023, 3, 40, 500),
        ("X", "Allergy", 2023, 1, 8, 400),
        ("J", "Oncology", 2023, 1, 3, 100),
        ("Y", None, 2023, 1, 40, 1000),
    ]
    assert_rows_match(five_providers("procedure_specialty_mix"), expected)


def test_top_groups(five_providers):
    rankings = {
        "specialty_payment": [
            (None, 1000, 1),
            ("Cardiology", 600, 3),
            ("Allergy", 400, 1),
        ],
        "state_payment": [
            ("", 1000, 1),
            ("XX", 400, 1),
            ("CA", 300, 2),
            ("NV", 300, 1),
        ],
        "specialty_providers": [("Cardiology", 600, 3), ("Allergy", 400, 1)],
    }
    expected = [
        (name, rank, *row)
        for name, rows in rankings.items()
        for rank, row in enumerate(rows, 1)
    ]
    assert_rows_match(five_providers("top_groups"), expected)


def test_each_overview_panel_applies_only_its_own_filters(five_providers):
    expected = [
        (2, "card", "total_payments", 300),
        (2, "card", "provider_count", 2),
        (2, "card", "total_services", 33),
        (2, "card", "total_beneficiary_lines", 50),
        (2, "card", "payment_per_provider", 150),
        (2, "card", "payment_per_service", 300 / 33),
        (2, "year", "2023", 300),
        (2, "specialty", "Cardiology", 600),
        (2, "state", "Caland", 300),
    ]
    expected += [
        (3, "card", item, 0 if item == "provider_count" else None)
        for _, _, item, _ in expected[:6]
    ]
    assert_rows_match(
        five_providers("report_overview", f"{SOMETHING} OR {NOTHING}"), expected
    )


def test_report_trends(five_providers):
    pages = {
        "provider": {2021: 100, 2022: 400, 2023: 1000},
        "specialty": {2021: 100, 2022: 200, 2023: 600},
        "geography": {2022: 200, 2023: 300},
        "procedure": {2021: 100, 2022: 200, 2023: 900},
    }
    expected = [
        (2, page, *point) for page, trend in pages.items() for point in trend.items()
    ]
    assert_rows_match(
        five_providers("report_trends", f"{SOMETHING} OR {NOTHING}"), expected
    )


def test_report_provider_unfiltered_and_sliced_by_latest_name(five_providers):
    rows = [
        ("A", "Abel", "Cardiology", "CA", 400, 33, 50, 400 / 33, 8, None, None),
        ("B", "Abel", "Cardiology", "NV", 500, 20, 50, 25, 10, None, None),
        ("C", "Cole", "Allergy", "XX", 600, 48, 40, 12.5, 15, None, None),
        ("D", None, None, "", 1000, 40, 20, 25, 50, None, None),
        ("E", "East", "Cardiology", "CA", 0, 10, 20, 0, 0, None, None),
    ]
    assert_rows_match(five_providers("report_provider"), rows)
    rows_by_selection = {1: rows, 2: rows[:3], 4: rows}
    assert_rows_match(
        five_providers("report_provider_sliced"),
        [
            (key, *row)
            for key, selected_rows in rows_by_selection.items()
            for row in selected_rows
        ],
    )


def test_report_provider_procedure_mix(five_providers):
    expected = [
        ("A", "Abel", 1, "X", "Checkup", 200),
        ("A", "Abel", 2, "J", "Visit", 100),
        ("B", "Abel", 1, "X", "Checkup", 300),
        ("C", "Cole", 1, "X", "Checkup", 400),
        ("D", None, 1, "Y", "Visit", 1000),
        ("E", "East", 1, "X", "Checkup", 0),
    ]
    assert_rows_match(five_providers("report_provider_procedure_mix"), expected)


def test_report_specialty(five_providers):
    expected = [
        ("Cardiology", 900, 63, 120, 5, 180, 0.7, 300 / 23, 1, True),
        ("Allergy", 600, 48, 40, 2, 300, 0.45, 50, 2, True),
    ]
    assert_rows_match(five_providers("report_specialty"), expected)


def test_report_geography(five_providers):
    expected = [
        (None, None, None, 600, 2, 300, 15, 0.45, 1, True),
        ("NV", "Nevland", "Hills", 500, 2, 250, 10, 0.4, 2, True),
        ("CA", "Caland", "West", 400, 3, 400 / 3, 400 / 70, 0.65, 3, True),
    ]
    assert_rows_match(five_providers("report_geography"), expected)


def test_report_procedure_breaks_ties_by_code(five_providers):
    expected = [
        ("X", "Checkup", 1200, 68, 6, 1200 / 68, 1, True),
        ("Y", "Visit", 1200, 80, 2, 15, 2, True),
        ("J", "Visit", 100, 3, 1, 100 / 3, 3, True),
    ]
    assert_rows_match(five_providers("report_procedure"), expected)


def test_sliced_rankings_start_from_one_but_keep_national_shares(five_providers):
    expected = [
        (
            2,
            "specialty",
            "Cardiology",
            None,
            None,
            900,
            63,
            120,
            5,
            180,
            None,
            None,
            0.7,
            300 / 23,
            1,
            True,
        ),
        (
            2,
            "geography",
            "NV",
            "Nevland",
            "Hills",
            500,
            None,
            None,
            2,
            250,
            10,
            None,
            0.4,
            None,
            1,
            True,
        ),
        (
            2,
            "procedure",
            "X",
            "Checkup",
            None,
            1200,
            68,
            None,
            6,
            None,
            None,
            1200 / 68,
            None,
            None,
            1,
            True,
        ),
    ]
    assert_rows_match(
        five_providers("report_rankings_sliced", f"{SOMETHING} OR {NOTHING}"), expected
    )


def test_report_procedure_geography(five_providers):
    expected = [
        ("X", "CA", "Caland", 200),
        ("X", "NV", "Nevland", 300),
        ("X", None, None, 400),
        ("J", "CA", "Caland", 100),
        ("Y", None, None, 1000),
    ]
    assert_rows_match(five_providers("report_procedure_geography"), expected)


def test_report_specialty_mix_for_selected_procedures(five_providers):
    expected = [
        (1, "Cardiology", 500),
        (1, "Allergy", 400),
        (1, "Oncology", 100),
        (1, None, 1000),
    ]
    expected += [(2, "Cardiology", 500), (2, "Allergy", 400)]
    assert_rows_match(
        five_providers("report_procedure_specialty_mix", f"NOT {TWO_YEARS}"), expected
    )


def test_report_cards_totals(five_providers):
    cards = {
        ("specialty", "total_payments"): (1500, 900, None),
        ("geography", "total_payments"): (1500, 500, None),
        ("geography", "provider_count"): (7, 2, None),
        ("procedure", "distinct_procedures"): (3, 1, 0),
    }
    expected = [
        (key, *card, value)
        for card, values in cards.items()
        for key, value in enumerate(values, 1)
    ]
    assert_rows_match(
        five_providers(
            "report_cards", f"NOT {TWO_YEARS} AND page NOT IN ('provider', 'outliers')"
        ),
        expected,
    )


def test_report_cards_peer_benchmarks(thirty_peers):
    cards = {
        ("provider", "avg_percentile_rank"): (1 / 3, None, None),
        ("provider", "avg_relative_cost_ratio"): (
            (30 + 30 + 1435 / 15.5) / 90,
            None,
            None,
        ),
        ("outliers", "benchmarkable_provider_count"): (30, 30, 0),
        ("outliers", "high_cost_provider_count"): (3, 3, 0),
        ("outliers", "high_cost_provider_rate"): (0.1, 0.1, None),
    }
    expected = [
        (key, *card, value)
        for card, values in cards.items()
        for key, value in enumerate(values, 1)
    ]
    assert_rows_match(
        thirty_peers(
            "report_cards", f"NOT {TWO_YEARS} AND page IN ('provider', 'outliers')"
        ),
        expected,
    )


def test_report_outliers_unfiltered_and_sliced_by_specialty(thirty_peers):
    rows = [
        (
            f"Cardiology-{n}",
            2023,
            "Example",
            "Cardiology",
            "CA",
            cost,
            15.5,
            n / 29,
            cost / 15.5,
            z,
            methods,
        )
        for n, cost, z, methods in [
            (27, 28, 1.1241667, 1),
            (28, 29, 1.2141, 1),
            (29, 1000, 88.5393667, 3),
        ]
    ]
    assert_rows_match(thirty_peers("report_outliers", "source_year != 2022"), rows)
    sliced = thirty_peers("report_outliers_sliced", "source_year != 2022")
    assert_rows_match(sliced, [(key, *row) for key in (1, 2, 4) for row in rows])


def test_report_provider_scatter(thirty_peers):
    expected = [
        ("provider", "Cardiology-29", None, 1037 / 3, (1 + 1030 / 15.5) / 3, 2 / 3),
        ("outliers", "Cardiology-29", True, 515, 515 / 15.5, 1),
        ("outliers", "Cardiology-29", False, 7, 1, 0),
    ]
    assert_rows_match(
        thirty_peers("report_provider_scatter", "rendering_npi = 'Cardiology-29'"),
        expected,
    )


def test_report_models(five_providers):
    model = "model1_payment_regressor"
    expected = [
        ("A", 2021, model, "Abel", 100, 130, None),
        ("B", 2022, model, "Abel", 200, 200, None),
        ("C", 2022, model, "Cole", 200, 200, None),
        ("A", 2023, model, "Abel", 300, 310, None),
        ("B", 2023, model, "Abel", 300, 270, None),
    ]
    assert_rows_match(five_providers("report_models"), expected)


def test_regression_metrics_for_single_row_and_constant_payments(five_providers):
    expected = [(2021, 1, 30, 30, None), (2022, 2, 0, 0, 1), (2023, 2, 20, 500**0.5, 0)]
    assert_rows_match(five_providers("regression_metrics"), expected)


def test_classification_metrics_are_zero_without_positives(thirty_peers):
    expected = [
        (2021, 2, 2, 0, 0, 0, 0, 0, 0),
        (2023, 7, 2, 2, 1, 2, 0.5, 2 / 3, 4 / 7),
    ]
    assert_rows_match(thirty_peers("classification_metrics"), expected)


def test_measures_model_metrics(thirty_peers):
    assert_rows_match(
        thirty_peers("measures_model_metrics"),
        [(10, 10, 0.75, 0.5, 2 / 3, 4 / 7, 8.5 / 12, 0.7)],
    )


def test_label_balance(thirty_peers):
    expected = [
        (2021, 0, 30, 100),
        (2022, 0, 27, 90),
        (2022, 1, 3, 10),
        (2023, 0, 27, 90),
        (2023, 1, 3, 10),
    ]
    assert_rows_match(thirty_peers("label_balance"), expected)


def test_measures_specialty(five_providers):
    expected = [
        ("year", 2021, 100, 1, 1, 100),
        ("year", 2022, 400, 2, 0.5, 200),
        ("year", 2023, 1000, 4, 0.5, 250),
        ("all", None, 1500, 7, 0.6, 1500 / 7),
    ]
    assert_rows_match(five_providers("measures_specialty"), expected)


def test_measures_state(five_providers):
    expected = [
        ("West", 2021, 100, 1, 1, 100),
        ("West", 2023, 300, 2, 0.3, 150),
        ("Hills", 2022, 200, 1, 0.5, 200),
        ("Hills", 2023, 300, 1, 0.3, 300),
        (None, 2022, 200, 1, 0.5, 200),
        (None, 2023, 400, 1, 0.4, 400),
    ]
    assert_rows_match(five_providers("measures_state"), expected)


def test_measures_procedure(five_providers):
    expected = [
        (False, 2021, 100, 10, 1, 10),
        (False, 2022, 400, 50, 2, 8),
        (False, 2023, 1900, 88, 5, 1900 / 88),
        (True, 2023, 100, 3, 1, 100 / 3),
    ]
    assert_rows_match(five_providers("measures_procedure"), expected)


def test_latest_growth_is_null_when_prior_year_is_missing(five_providers):
    assert_rows_match(
        five_providers("measures_latest_growth"),
        [("West", None, None), ("Hills", 0.5, 0), (None, 6, 0.2)],
    )


def test_growth_uses_prior_year_outside_selection(five_providers):
    expected = [
        (4, "all", None, 2023, 600, 200, 43, 10, 2, 3.3),
        (4, "year", None, 2023, 600, 200, 43, 10, 2, 3.3),
        (4, "year", None, 2021, 100, None, 10, None, None, None),
        (4, "region", "West", 2023, 300, None, 33, None, None, None),
        (4, "region", "Hills", 2023, 300, 200, 10, 10, 0.5, 0),
    ]
    assert_rows_match(
        five_providers("measures_growth_by_selection", f"NOT {EVERYTHING}"), expected
    )


def test_each_invariant_detects_violations(spark):
    groups = make_df(
        spark,
        [(29, True), (29, False), (30, True)],
        "peer_group_size int, benchmark_reliable boolean",
    )
    payments = make_df(
        spark, [[1.0], [0.0], [-1.0], [None]], "provider_total_payment double"
    )
    result = warehouse_invariants(
        spark.range(5),
        spark.range(4),
        payments,
        groups,
        groups.where("benchmark_reliable"),
    )
    expected = [
        ("typed_equals_raw", 5, 1, False),
        ("payment_positive", 4, 3, False),
        ("small_groups_unreliable", 2, 1, False),
        ("small_groups_unflagged", 2, 1, False),
    ]
    assert_rows_match(result.collect(), expected)

"""Tests that exact queries match their reference SQL definitions."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from peerlens.catalog import all_queries
from peerlens.sql_definitions import definition_names
from tests.builders import (
    HEADER,
    LandedFile,
    make_peer_group,
    make_raw_line,
    write_input,
    write_landed_files,
)
from tests.compare import assert_same_table, run_sql_definition

QUERIES = all_queries()

# Maps job names to SQL definitions that are named after the output rather than the job.
DEFINITION_TO_QUERY = {
    "build_gold_tables": "analytical_row_counts",
    "validate_export": "faithful_export_checks",
    "stream_raw_load": "loaded_rows",
    "stream_service_lines": "service_lines",
    "stream_provider_totals": "provider_totals",
    "stream_provider_outliers": "provider_outliers",
    "stream_score_monitor": "score_quality_by_specialty",
}
EXACT_MATCH_DEFINITIONS = sorted(
    {*DEFINITION_TO_QUERY, *set(QUERIES).intersection(definition_names())}
)
ORDERING_GROUPS = [
    "describe_features",
    "encode_categoricals",
    "peer_box_stats",
    "peer_stats",
    "procedure_year",
    "provider_benchmark",
    "report_procedure",
    "roc_curve",
    "specialty_year",
]


def assert_as_defined(spark, name, folder):
    assert_same_table(
        QUERIES[name](spark, folder),
        run_sql_definition(DEFINITION_TO_QUERY.get(name, name), folder),
    )


@pytest.fixture(scope="module")
def awkward_dir(spark, tmp_path_factory):
    """Write synthetic input tables that cover edge cases and return their directory."""
    folder = tmp_path_factory.mktemp("awkward")
    null_fields = dict.fromkeys(
        ["rndrng_prvdr_type", "rndrng_prvdr_state_abrvtn", "rndrng_prvdr_last_org_name"]
    )
    lines = [
        *make_peer_group([*range(1, 30), 1000]),
        *make_peer_group(range(2, 33), year=2021),
        *make_peer_group([5] * 29 + [50], specialty=""),
        *make_peer_group([7] * 30, specialty="Flat", year=2022),
        *make_peer_group([3, 4], specialty="cardiology"),
        *[
            make_raw_line(
                "twice",
                rndrng_prvdr_state_abrvtn=" xx\u00a0",
                hcpcs_cd="J1",
                hcpcs_drug_ind="Y",
            )
        ]
        * 2,
        make_raw_line(
            " ", 2019, hcpcs_cd="", rndrng_prvdr_state_abrvtn=" ", place_of_srvc=None
        ),
        make_raw_line(
            "blank",
            payment=None,
            tot_benes="*",
            tot_srvcs=None,
            hcpcs_cd="0",
            hcpcs_desc=None,
            **null_fields,
        ),
        make_raw_line(
            "blank",
            2022,
            payment=0,
            tot_benes="0",
            rndrng_prvdr_last_org_name="O'Example \\ ${x}",
        ),
        make_raw_line("refund", payment=-8, rndrng_prvdr_ent_cd="X", place_of_srvc="f"),
        make_raw_line("trace", tot_srvcs="0.25", rndrng_prvdr_ruca="n/a"),
    ]
    write_input(folder, "raw_service_lines", lines)
    write_landed_files(
        folder,
        LandedFile(1, "a/2022.csv", year=2022),
        LandedFile(2, "a/new.csv", make_peer_group(range(1, 41)), year=2024, hour=9),
        LandedFile(3, "b/new.csv", [make_raw_line("older")], year=2021),
        LandedFile(4, "2023.csv", [make_raw_line(), "cut,off"]),
        LandedFile(
            5,
            "folder/",
            ["", make_raw_line("nameless")],
            header=HEADER.upper(),
            year=2017,
        ),
        LandedFile(6, "2021.csv", ["orphan"], header=None, year=2021),
    )
    write_input(
        folder,
        "source_catalog",
        [(year, f"x/y.z/r{year}.v1.csv", None) for year in (2020, 2021, 2023, 2024)],
    )
    write_input(
        folder,
        "state_regions",
        [("CA", "Caland", "West", "Coast"), ("NV", "Nevland", "West", "Hills")],
    )
    forecasts = [
        ("Cardiology-0", 2021, 40.0),
        *[("Cardiology-1", 2023, 1.0)] * 2,
        ("Cardiology-2", 2023, 70.0),
    ]
    forecasts += [
        ("Flat-0", 2022, 140.0),
        ("Flat-1", 2022, 140.0),
        ("refund", 2023, 1.0),
        ("trace", 2023, None),
    ]
    write_input(folder, "payment_forecasts", forecasts)
    scores = [
        (f"Cardiology-{i}", 2023, [0.0, 0.07, 0.29, 0.5, 0.57, 1.0][i % 6])
        for i in [*range(30), 29]
    ]
    scores += [
        ("Flat-0", 2022, 0.3),
        ("Cardiology-30", 2021, 0.9),
        ("Flat-1", 2022, float("nan")),
        ("x", 2023, 0.5),
    ]
    write_input(folder, "high_cost_scores", scores)
    selections = [
        (1, None, [], None, None, None, None),
        (2, [2023, None, 2023], [""], ["CA"], None, None, [""]),
        (3, None, [None], ["XX"], None, None, None),
        (4, None, None, None, ["West"], ["O'Example \\ ${x}"], None),
    ]
    write_input(folder, "slicer_selections", selections)
    return str(folder)


@pytest.fixture(scope="module", params=["data_dir", "awkward_dir"])
def comparisons(request, spark):
    """Run the selected comparisons on one directory concurrently, since a single query on small tables uses few cores."""
    folder = request.getfixturevalue(request.param)
    cases = (
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    )
    query_names = [
        case["name"] for case in cases if case["comparisons"] == request.param
    ]
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(assert_as_defined, spark, name, folder)
            for name in query_names
        }


@pytest.mark.parametrize("name", ORDERING_GROUPS)
def test_splitting_hot_groups_preserves_results(spark, data_dir, hot_groups, name):
    assert_as_defined(spark, name, data_dir)

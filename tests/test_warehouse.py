"""End-to-end job tests on small synthetic files, run through the CLI where a command exists."""

import shlex
from pathlib import Path

import pytest

from peerlens.cli import PAGES, main
from peerlens.ingest.loader import load
from peerlens.marts.lines import service_lines
from peerlens.marts.providers import provider_year
from peerlens.plans.warehouse import Warehouse
from peerlens.sources.table_store import TableStore
from peerlens.star.evaluation import evaluate
from peerlens.star.measures import GROWTH_MEASURES, MEASURES
from tests.builders import (
    HEADER,
    LandedFile,
    csv_line,
    make_peer_group,
    write_input,
    write_landed_files,
)
from tests.compare import assert_same_rows, assert_same_table, run_sql_definition


def run(command):
    return main(shlex.split(command))


def write_csv(path, lines):
    path.write_text("\n".join([HEADER, *map(csv_line, lines), ""]))
    return path


@pytest.fixture(scope="module")
def site(spark, tmp_path_factory):
    """Build and export a warehouse from two yearly files, refresh it with a third year, and return the root directory."""
    root = tmp_path_factory.mktemp("site")
    files = {
        year: write_csv(root / f"{year}.csv", make_peer_group(range(1, 41), year=year))
        for year in (2022, 2023)
    }
    write_input(root, "source_catalog", [(2023, str(files[2023]), None)])
    write_landed_files(
        root, LandedFile(1, "2024.csv", make_peer_group(range(2, 42)), year=2024)
    )
    warehouse_arg = f"--warehouse {root}/warehouse"
    export_arg = f"--export {root}/export"
    assert run(f"load {files[2022]} --year 2022 {warehouse_arg}") == 0
    assert (
        run(
            f"ingest --years 2023 1999 --catalog {root}/source_catalog.parquet {warehouse_arg}"
        )
        == 0
    )
    assert run(f"unused {warehouse_arg}") == 0
    assert (
        run(f"clean {warehouse_arg}")
        == run(f"build {warehouse_arg}")
        == run(f"export {warehouse_arg} {export_arg}")
        == 0
    )
    assert len(TableStore(spark, f"{root}/export").names()) == 12
    assert run(f"refresh --landing {root} {warehouse_arg} {export_arg} --trees 2") == 0
    return root


def test_refresh_updates_tables_to_latest_year(spark, site):
    export = TableStore(spark, f"{site}/export")
    assert len(export.names()) == 14
    export.register_views()
    for name in (
        "fact_provider_service_year",
        "fact_procedure_specialty_mix",
        "fact_model_predictions",
    ):
        assert spark.sql(f"SELECT DISTINCT source_year FROM {name}").collect() == [
            (2024,)
        ]
    assert export["dim_geography"].first().state_name == "California"
    assert Warehouse(spark, f"{site}/warehouse").manifest.read().count() == 3


def test_all_measures_are_non_null_on_export(spark, site):
    row = evaluate(
        TableStore(spark, f"{site}/export"), [*MEASURES, *GROWTH_MEASURES]
    ).first()
    assert None not in row
    assert (
        row.total_payments
        == row.specialty_payments
        == row.state_payments
        == row.procedure_payments
    )


def test_cli_evaluates_measures(spark, site, tmp_path):
    filters = "--filter source_year=2022 --filter source_year=2023"
    assert (
        run(
            f"measure total_payments --by census_region {filters} --export {site}/export --output {tmp_path}/x"
        )
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/x").collect() == [
        ("West", 2 * 20 * sum(range(1, 41)))
    ]


@pytest.mark.parametrize("page", PAGES)
def test_page_reads_export_and_applies_filters(spark, site, page):
    export = TableStore(spark, f"{site}/export")
    matching_df = PAGES[page](export, {"provider_specialty": ["Cardiology"]})
    assert (
        matching_df.count()
        > PAGES[page](
            export, {"provider_specialty": ["Allergy"], "source_year": [1999]}
        ).count()
    )


def test_report_refresh_overwrites_previous_report(spark, site, tmp_path):
    for folder, selection_id in [("before", 1), ("after", 2)]:
        write_input(
            tmp_path / folder, "slicer_selections", [{"selection_id": selection_id}]
        )
        selections_path = tmp_path / folder / "slicer_selections.parquet"
        assert (
            run(
                f"refresh-report --export {site}/export --selections {selections_path} --report {tmp_path}/report"
            )
            == 0
        )
    report = TableStore(spark, f"{tmp_path}/report")
    assert len(report.names()) == 11
    assert report["report_cards"].select("selection_id").collect() == [(2,)] * 9


def test_cli_scores_with_saved_model(spark, site, tmp_path):
    assert (
        run(
            f"score payment --year 2024 --warehouse {site}/warehouse --output {tmp_path}/x"
        )
        == 0
    )
    stored_df = Warehouse(spark, f"{site}/warehouse")[
        "model1_payment_regressor_predictions"
    ]
    assert_same_table(spark.read.parquet(f"{tmp_path}/x"), stored_df)


def test_cli_explains_scores_and_looks_up_providers(spark, site, tmp_path):
    assert (
        run(
            f"score high-cost --explain --year 2024 --warehouse {site}/warehouse --output {tmp_path}/why"
        )
        == 0
    )
    assert (
        run(
            f"look-up Example --fact fact_provider_year --export {site}/export --output {tmp_path}/who"
        )
        == 0
    )
    assert [
        spark.read.parquet(f"{tmp_path}/{name}").count() for name in ("why", "who")
    ] == [9 * 40, 3 * 40]


def test_validation_fails_when_fact_row_is_missing(spark, site, tmp_path):
    report_path = Path(site, "warehouse", "validation_report.md")
    assert run(f"validate --warehouse {site}/warehouse --export {site}/export") == 0
    assert "PASSED: all 11 checks" in report_path.read_text()
    export = TableStore(spark, f"{site}/export")
    incomplete_export = TableStore(spark, str(tmp_path))
    for name in set(export.names()) - {"fact_provider_year"}:
        (tmp_path / name).symlink_to(export.path(name))
    incomplete_export.write(
        "fact_provider_year", export["fact_provider_year"].offset(1)
    )
    assert run(f"validate --warehouse {site}/warehouse --export {tmp_path}") == 1
    assert "FAILED: export_payment, fact_rows" in report_path.read_text()


@pytest.mark.parametrize(
    "command", ["query provider_outliers", "stream outliers --table {folder}/live"]
)
def test_cli_computes_outliers_without_warehouse(spark, data_dir, tmp_path, command):
    assert (
        run(
            f"{command.format(folder=tmp_path)} --input {data_dir} --output {tmp_path}/x"
        )
        == 0
    )
    assert_same_table(
        spark.read.parquet(f"{tmp_path}/x"),
        run_sql_definition("provider_outliers", data_dir),
    )


def test_load_fails_when_file_is_rejected(spark, tmp_path):
    (tmp_path / "short.csv").write_text("Rndrng_NPI\n1\n")
    assert (
        run(f"load {tmp_path}/short.csv --year 2023 --warehouse {tmp_path}/warehouse")
        == 1
    )


def test_ingest_loads_nothing_when_no_year_matches_catalog(spark, tmp_path):
    (tmp_path / "catalog.csv").write_text(
        "source_year,csv_location\n2023,elsewhere.csv\n"
    )
    assert (
        run(
            f"ingest --years 1999 --catalog {tmp_path}/catalog.csv --warehouse {tmp_path}"
        )
        == 0
    )
    assert Warehouse(spark, str(tmp_path)).raw.read().isEmpty()

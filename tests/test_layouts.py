"""Tests that table layouts reduce shuffles, sorts and scans, using a warehouse of synthetic providers."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from peerlens.ml.features import payment_features
from peerlens.peers.history import outlier_history
from peerlens.plans.warehouse import BUCKETS_SETTING, Warehouse, build_analytical
from peerlens.session import using_settings
from peerlens.sources.layouts import BUCKETS_FILE
from peerlens.sources.table_store import TableStore
from peerlens.star import drill_through, tables
from peerlens.star.evaluation import evaluate
from peerlens.star.export import export_star
from tests.builders import make_df, make_raw_df, make_raw_line
from tests.compare import assert_same_rows, assert_same_table
from tests.watch import count_scanned_rows, collect_operator_row_counts

YEARS = range(2018, 2024)
PROVIDERS = 2000
ROWS_PER_GROUP = 100


@pytest.fixture(scope="module")
def warehouse(spark, tmp_path_factory):
    lines = [
        make_raw_line(
            n * 7919 % 10007,
            year,
            1 + (n * year) % 97,
            rndrng_prvdr_last_org_name=f"Name{n % 1000}",
        )
        for n in range(PROVIDERS)
        for year in YEARS
    ]
    store = Warehouse(
        spark, str(tmp_path_factory.mktemp("layouts") / "it's a warehouse")
    )
    with using_settings(spark, {BUCKETS_SETTING: "5"}):
        build_analytical(store, make_raw_df(spark, lines))
    return store


@pytest.fixture(scope="module")
def export(spark, warehouse, tmp_path_factory):
    export_store = TableStore(spark, str(tmp_path_factory.mktemp("export")))
    export_star(warehouse, export_store, rows_per_group=ROWS_PER_GROUP)
    return export_store


@pytest.fixture
def without_broadcasts(spark):
    with using_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


def get_operator_names(df):
    return [name for name, _ in collect_operator_row_counts(df)]


def test_bucketed_write_creates_one_sorted_file_per_bucket_and_cleans_up_catalog(
    spark, warehouse
):
    files = list(Path(warehouse.path("provider_benchmark")).glob("*.parquet"))
    assert len(files) == 5
    for file in files:
        keys = list(
            zip(
                *pq.read_table(file, columns=["rendering_npi", "source_year"])
                .to_pydict()
                .values()
            )
        )
        assert keys == sorted(keys)
    assert spark.sql("SHOW TABLES LIKE 'peerlens_*'").isEmpty()


@pytest.mark.parametrize("derive", [tables.fact_provider_year, outlier_history])
def test_bucketing_avoids_shuffle_for_provider_joins_and_lags(
    spark, warehouse, without_broadcasts, derive
):
    table_names = ("provider_year", "provider_benchmark")
    bucketed_df = derive(*map(warehouse.read, table_names))
    unbucketed_df = derive(
        *(spark.read.parquet(warehouse.path(name)) for name in table_names)
    )
    assert "SortMergeJoin" in get_operator_names(
        bucketed_df
    ) and "ShuffleExchange" not in get_operator_names(bucketed_df)
    assert get_operator_names(unbucketed_df).count("ShuffleExchange") == 2
    assert_same_table(bucketed_df, unbucketed_df)


def test_provider_star_tables_and_lag_features_avoid_shuffle_and_sort(warehouse):
    providers_df = warehouse["provider_year"]
    fact_df = tables.fact_provider_year(
        providers_df.hint("merge"), warehouse["provider_benchmark"]
    )
    for result_df in (
        fact_df,
        payment_features(providers_df),
        tables.dim_provider(providers_df),
    ):
        assert not {"ShuffleExchange", "Sort"}.intersection(
            get_operator_names(result_df)
        )


def test_rebuild_with_new_bucket_count_updates_catalog_table(
    spark, warehouse, tmp_path, without_broadcasts
):
    spark.sql(f"CREATE DATABASE claims LOCATION '{tmp_path}/catalog'")
    catalog_warehouse = Warehouse(spark, str(tmp_path), database="claims")
    for num_buckets in (3, 4):
        with using_settings(spark, {BUCKETS_SETTING: str(num_buckets)}):
            catalog_warehouse.write(
                "provider_year",
                warehouse["provider_year"].where(f"source_year < {2018 + num_buckets}"),
            )
        counts_df = spark.sql(
            "SELECT count(*) FROM claims.provider_year GROUP BY rendering_npi"
        )
        assert (
            "ShuffleExchange" not in get_operator_names(counts_df)
            and counts_df.collect() == [(num_buckets,)] * PROVIDERS
        )
        assert (
            json.loads(
                Path(catalog_warehouse.path("provider_year"), BUCKETS_FILE).read_text()
            )["count"]
            == num_buckets
        )
    mismatched_buckets_df = tables.fact_provider_year(
        catalog_warehouse["provider_year"], warehouse["provider_benchmark"]
    )
    assert mismatched_buckets_df.where("benchmark_reliable").count() == 4 * PROVIDERS
    spark.range(1).write.saveAsTable("claims.provider_outliers")
    with pytest.raises(FileExistsError, match="managed table"):
        catalog_warehouse.write("provider_outliers", warehouse["provider_outliers"])


@pytest.mark.parametrize(
    ("table", "condition", "matching", "row_groups"),
    [
        (
            "fact_provider_year",
            "source_year = 2020",
            PROVIDERS,
            PROVIDERS // ROWS_PER_GROUP + 1,
        ),
        ("fact_provider_year", "rendering_npi = '7919'", len(YEARS), len(YEARS) + 1),
        ("fact_provider_year", "rendering_npi = '7919' AND source_year = 2020", 1, 1),
        ("fact_provider_year", "rendering_npi = '7919 is absent'", 0, 0),
        ("fact_provider_service_year", "rendering_npi IN ('0', '7919')", 2, 2),
        ("dim_provider", "provider_name = 'Name500'", 2, 3),
    ],
)
def test_filter_prunes_row_groups_in_export(
    export, table, condition, matching, row_groups
):
    filtered_df = export[table].where(condition)
    assert (
        count_scanned_rows(filtered_df)
        <= row_groups * ROWS_PER_GROUP
        <= export[table].count() / 5
    )
    assert filtered_df.count() == matching


def test_name_filter_scans_all_rows_without_bloom_filters(spark, export):
    no_bloom_df = spark.read.option("parquet.filter.bloom.enabled", "false").parquet(
        export.path("dim_provider")
    )
    assert (
        count_scanned_rows(no_bloom_df.where("provider_name = 'Name500'")) == PROVIDERS
    )


def test_measure_filter_prunes_row_groups(export):
    assert (
        count_scanned_rows(
            evaluate(export, ["total_payments"], filters={"source_year": [2020]})
        )
        <= PROVIDERS + 100
    )


@pytest.mark.parametrize("listed_values", [1000, 1])
def test_drill_through_finds_providers_with_same_name_via_filter_or_join(
    spark, export, monkeypatch, listed_values
):
    monkeypatch.setattr(drill_through, "MAX_LISTED_VALUES", listed_values)
    names_df = make_df(
        spark, [["Name1"], ["Name1"], ["Nobody"], [None]], "provider_name string"
    )
    lines_df = drill_through.drill_through(
        export, "fact_provider_service_year", names_df
    )
    result_df = lines_df.select("provider_name", "rendering_npi", "source_year")
    assert (count_scanned_rows(result_df) < 3 * ROWS_PER_GROUP) == (listed_values > 1)
    assert_same_rows(
        result_df.collect(), [("Name1", str(n * 7919 % 10007), 2023) for n in (1, 1001)]
    )

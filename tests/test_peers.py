"""Tests for outlier rules on synthetic peer groups with known results, and for approximations against exact values."""

import itertools
import random

import numpy as np
import pytest

from peerlens.marts import queries as marts
from peerlens.peers import queries
from peerlens.peers.iterated import iterated_peer_outliers
from peerlens.plans.derived import BenchmarkedTables
from tests.builders import make_peer_group, make_raw_df, make_raw_line, write_input
from tests.compare import assert_same_rows, run_sql_definition


def build_benchmarked_tables(spark, lines):
    return BenchmarkedTables(spark, "", raw=make_raw_df(spark, lines))


def collect_outlier_flags(spark, costs):
    columns = [
        "flag_percentile_method",
        "flag_iqr_method",
        "flag_robust_z_method",
        "methods_triggered_count",
    ]
    return (
        build_benchmarked_tables(spark, make_peer_group(costs))
        .provider_outliers.select("payment_per_beneficiary", *columns)
        .collect()
    )


def assert_near_quantile(estimate, values, level):
    rank_tolerance = 0.001 + 2 / len(values)
    low, high = np.quantile(
        values, [max(level - rank_tolerance, 0), min(level + rank_tolerance, 1)]
    )
    assert low - 1e-9 <= estimate <= high + 1e-9


def test_extreme_outlier_triggers_all_rules(spark):
    expected = [
        (28.0, True, False, False, 1),
        (29.0, True, False, False, 1),
        (1000.0, True, True, True, 3),
    ]
    assert_same_rows(collect_outlier_flags(spark, [*range(1, 30), 1000]), expected)


def test_tied_top_values_share_minimum_rank(spark):
    assert_same_rows(
        collect_outlier_flags(spark, [*range(1, 27), *[100] * 4]),
        [(100.0, False, True, True, 2)] * 4,
    )


def test_zero_mad_yields_null_z_flag_and_method_count(spark):
    assert_same_rows(
        collect_outlier_flags(spark, [5] * 29 + [50]), [(50.0, True, True, None, None)]
    )


def test_small_peer_group_keeps_rows_with_null_statistics(spark):
    tables = build_benchmarked_tables(spark, make_peer_group([*range(1, 29), 1000]))
    result_df = tables.fact_provider_year.select(
        "benchmark_reliable", "robust_z_payment_per_beneficiary", "is_high_cost_outlier"
    )
    assert result_df.collect() == [(False, None, False)] * 29


def test_iterative_removal_detects_masked_outliers(spark, any_group_size):
    groups = {
        "masked": [*range(1, 36), 62, 70, *range(1000, 1008)],
        "runs out of peers": [*range(1, 28), 55, 1000, 2000],
        "flat": [5] * 39 + [900],
        "small": [1, 2, 3, 900],
    }
    expected = []
    for specialty, costs in groups.items():
        for iteration in itertools.count(1):
            median = float(np.median(costs))
            mad = float(np.median([abs(cost - median) for cost in costs]))
            outliers = [
                cost
                for cost in costs
                if len(costs) >= 30 and mad and 0.6745 * (cost - median) / mad > 3.5
            ]
            if not outliers:
                break
            expected += [
                (
                    specialty,
                    float(c),
                    iteration,
                    len(costs),
                    median,
                    0.6745 * (c - median) / mad,
                )
                for c in outliers
            ]
            costs = [cost for cost in costs if cost not in outliers]
    assert max(row[2] for row in expected) > 1
    lines = [
        line
        for specialty, costs in groups.items()
        for line in make_peer_group(costs, specialty)
    ]
    outliers_df = iterated_peer_outliers(
        build_benchmarked_tables(spark, lines).provider_year
    )
    assert_same_rows(
        outliers_df.drop(
            "rendering_npi", "source_year", "methodology_disclaimer"
        ).collect(),
        expected,
    )


def test_first_iteration_matches_robust_z_rule(spark, data_dir):
    first_round_df = queries.iterated_peer_outliers(spark, data_dir).where(
        "removal_round = 1"
    )
    flagged = [
        row
        for row in run_sql_definition("provider_outliers", data_dir).to_pylist()
        if row["flag_robust_z_method"]
    ]
    assert_same_rows(
        first_round_df.select("rendering_npi", "source_year", "robust_z").collect(),
        [
            (
                row["rendering_npi"],
                row["source_year"],
                row["robust_z_payment_per_beneficiary"],
            )
            for row in flagged
        ],
    )


def test_case_mix_detects_anomaly_missed_by_cost_rules(spark, tmp_path):
    rng = random.Random(3)

    def make_provider_lines(npi, codes):
        volumes = (str(rng.randint(20, 40)) for _ in codes)
        return [
            make_raw_line(npi, payment=rng.uniform(9, 11), hcpcs_cd=c, tot_srvcs=n)
            for c, n in zip(codes, volumes)
        ]

    lines = [line for npi in range(200) for line in make_provider_lines(npi, "ABC")]
    lines += [make_raw_line("planted", hcpcs_cd=code, tot_srvcs="30") for code in "XYZ"]
    lines += [
        make_raw_line(
            "unknown",
            payment=None,
            tot_srvcs=None,
            tot_benes=None,
            rndrng_prvdr_type=None,
        )
    ]
    write_input(tmp_path, "raw_service_lines", lines)
    rows = sorted(
        queries.case_mix_anomalies(spark, str(tmp_path)).collect(),
        key=lambda row: -row.anomaly_score,
    )
    assert len(rows) == 202
    assert (rows[0].rendering_npi, rows[0].leading_trait) == (
        "planted",
        "procedure_divergence",
    )
    assert rows[0].is_case_mix_anomaly and not rows[0].is_high_cost_outlier
    assert sum(row.is_case_mix_anomaly for row in rows) <= 3
    assert (rows[-1].rendering_npi, rows[-1].anomaly_score, rows[-1].leading_trait) == (
        "unknown",
        0,
        None,
    )


def test_case_mix_flags_one_provider_year_in_a_thousand(spark, data_dir):
    rows = queries.case_mix_anomalies(spark, data_dir).collect()
    assert sum(row.is_case_mix_anomaly for row in rows) == pytest.approx(
        len(rows) / 1000, abs=1
    )


@pytest.fixture(scope="module", params=["supplied", "large groups"])
def sketched_dir(request, spark, data_dir, tmp_path_factory):
    """Return the supplied data directory, or a synthetic one with groups large enough to trigger sketch compression."""
    if request.param == "supplied":
        return data_dir
    rng = random.Random(5)
    input_dir = tmp_path_factory.mktemp("sketched")
    costs = [round(rng.lognormvariate(3, 1), 2) if n % 3 else 25 for n in range(40_000)]
    write_input(
        input_dir,
        "raw_service_lines",
        [*make_peer_group(costs), make_raw_line(" ", hcpcs_cd="lonely", payment=None)],
    )
    return str(input_dir)


def test_approx_peer_stats_are_within_error_bounds(spark, sketched_dir):
    peers_pdf = run_sql_definition("peer_costs", sketched_dir).to_pandas()
    grouped_costs = peers_pdf.groupby(["provider_specialty", "source_year", "metric"])[
        "cost"
    ]
    rows = queries.approx_peer_stats(spark, sketched_dir).collect()
    assert len(rows) == grouped_costs.ngroups
    for row in rows:
        peer_costs = grouped_costs.get_group(row[:3])
        assert row.peer_group_size == len(peer_costs)
        if (values := peer_costs.dropna()).empty:
            assert row[4:] == (None,) * 5
            continue
        for estimate, level in zip(row[4:8], (0.25, 0.5, 0.75, 0.9)):
            assert_near_quantile(estimate, values, level)
        assert_near_quantile(row.mad, abs(values - row.p50), 0.5)


def test_approx_ranks_are_monotonic_and_within_error_bounds(spark, sketched_dir):
    exact_pdf = (
        run_sql_definition("provider_benchmark", sketched_dir)
        .to_pandas()
        .query("benchmark_reliable")
    )
    approx_pdf = (
        queries.approx_provider_ranks(spark, sketched_dir).toArrow().to_pandas()
    )
    joined_pdf = approx_pdf.merge(
        exact_pdf, on=["rendering_npi", "source_year"], suffixes=("", "_exact")
    )
    assert len(joined_pdf) == len(exact_pdf) == len(approx_pdf)
    error = abs(
        joined_pdf.approx_percentile_rank
        - joined_pdf.percentile_rank_payment_per_beneficiary
    )
    assert (error <= 0.005 + 2 / joined_pdf.peer_group_size).all()
    assert (joined_pdf.is_top_tenth == (joined_pdf.approx_percentile_rank >= 0.9)).all()
    sorted_groups = joined_pdf.sort_values("payment_per_beneficiary").groupby(
        ["provider_specialty", "source_year"]
    )
    assert sorted_groups.approx_percentile_rank.is_monotonic_increasing.all()


def test_approx_procedure_metrics_are_within_error_bounds(spark, sketched_dir):
    lines_pdf = run_sql_definition("service_lines", sketched_dir).to_pandas()
    exact_pdf = lines_pdf.groupby(["hcpcs_code", "source_year"]).agg(
        providers=("rendering_npi", "nunique"),
        prices=("avg_payment_amt", list),
        payment=("est_total_payment", "sum"),
    )
    estimates = {
        row[:2]: row
        for row in marts.approx_procedure_year(spark, sketched_dir).collect()
    }
    assert len(estimates) == len(exact_pdf)
    for key, provider_count, prices, payment in exact_pdf.itertuples():
        row, non_null_prices = estimates[key], [
            price for price in prices if not np.isnan(price)
        ]
        assert (row.line_count, row.total_payment or 0) == (
            len(prices),
            pytest.approx(payment),
        )
        assert (
            row.approx_provider_count >= 1
            and abs(row.approx_provider_count - provider_count)
            <= 0.05 * provider_count + 3
        )
        if non_null_prices:
            assert_near_quantile(row.approx_median_payment, non_null_prices, 0.5)
        else:
            assert row.approx_median_payment is None


def test_approx_provider_counts_are_within_error_bounds(spark, sketched_dir):
    npis_by_group = {}
    for row in run_sql_definition("provider_year", sketched_dir).to_pylist():
        values = row["source_year"], row["provider_specialty"], row["provider_state"]
        for grouping_flags in itertools.product([True, False], repeat=3):
            key = (
                *grouping_flags,
                *(
                    value if is_grouped else None
                    for is_grouped, value in zip(grouping_flags, values)
                ),
            )
            npis_by_group.setdefault(key, []).append(row["rendering_npi"])
    estimates = {
        row[:6]: row
        for row in marts.approx_provider_counts(spark, sketched_dir).collect()
    }
    assert estimates.keys() == npis_by_group.keys()
    for key, npis in npis_by_group.items():
        assert estimates[key].provider_years == len(npis)
        assert (
            abs(estimates[key].approx_provider_count - len(set(npis)))
            <= 0.05 * len(set(npis)) + 3
        )

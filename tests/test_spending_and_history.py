"""Tests for spending drivers and outlier history against hand-calculated results, using synthetic providers."""

from peerlens.marts.lines import service_lines
from peerlens.marts.providers import provider_year
from peerlens.peers.benchmark import provider_benchmark
from peerlens.peers.history import outlier_history
from peerlens.peers.spending import spending_drivers
from peerlens.sources.scratch import materialize
from tests.builders import make_peer_group, make_raw_df, make_raw_line
from tests.compare import assert_same_rows


def make_billing_line(
    npi, code, beneficiaries, services, price, standardized_price, **overrides
):
    amounts = {
        "tot_benes": str(beneficiaries),
        "tot_srvcs": str(services),
        "avg_mdcr_stdzd_amt": str(standardized_price),
    }
    return make_raw_line(npi, payment=price, hcpcs_cd=code, **amounts, **overrides)


def test_decomposes_spending_into_price_intensity_and_mix(spark):
    # Standardized cost per beneficiary is 400 / 20 for X, 500 / 10 for Y (null place of service), and 900 / 30 overall.
    lines = [
        make_billing_line("dear", "X", 10, 10, 15, 10),
        *[make_billing_line("busy", "X", 5, 15, 10, 10)] * 2,
        make_billing_line(
            "mixed",
            "Y",
            10,
            2.5,
            200,
            200,
            place_of_srvc=None,
            rndrng_prvdr_state_abrvtn=None,
        ),
        make_billing_line("dear", "Z", 10, 10, 15, 0),
        make_billing_line("alone", "X", 10, 10, 99, 99, rndrng_prvdr_type="Allergy"),
    ]
    cleaned_df = service_lines(make_raw_df(spark, lines))
    drivers_df = spending_drivers(
        cleaned_df, materialize(provider_year(cleaned_df)), min_peers=3
    ).drop("source_year")
    expected = [
        ("provider", "dear", 150.0, 100.0, 200.0, 300.0, 1.5, 0.5, 2 / 3),
        ("provider", "busy", 300.0, 300.0, 200.0, 300.0, 1.0, 1.5, 2 / 3),
        ("provider", "mixed", 500.0, 500.0, 500.0, 300.0, 1.0, 1.0, 5 / 3),
        ("state", "CA", 450.0, 400.0, 400.0, 600.0, 1.125, 1.0, 2 / 3),
        ("state", None, 500.0, 500.0, 500.0, 300.0, 1.0, 1.0, 5 / 3),
    ]
    assert_same_rows(drivers_df.collect(), expected)


def test_unflagged_or_missing_year_resets_outlier_streak(spark):
    costs = {2016: 30, 2017: 40, 2018: 1, 2019: 20, 2021: 15, 2022: 11}
    lines = [make_raw_line("watched", year, cost) for year, cost in costs.items()]
    lines += [
        line
        for year in range(2016, 2023)
        for line in make_peer_group([10] * 30, year=year)
    ]
    providers_df = materialize(provider_year(service_lines(make_raw_df(spark, lines))))
    history_df = outlier_history(providers_df, provider_benchmark(providers_df)).select(
        "source_year",
        "prior_year",
        "prior_percentile_rank",
        "years_observed",
        "years_flagged",
        "flagged_in_a_row",
        "excess_payment",
        "excess_payment_so_far",
    )
    expected = [
        (2016, None, None, 1, 1, 1, 400.0, 400.0),
        (2017, 2016, 1.0, 2, 2, 2, 600.0, 1000.0),
        (2019, 2018, 0.0, 4, 3, 1, 200.0, 1200.0),
        (2021, 2019, 1.0, 5, 4, 1, 100.0, 1300.0),
        (2022, 2021, 1.0, 6, 5, 2, 20.0, 1320.0),
    ]
    assert_same_rows(history_df.collect(), expected)

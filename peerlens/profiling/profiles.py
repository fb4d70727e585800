"""Datasets for the exploratory charts: data profiles and benchmark sanity checks."""

from pyspark.sql import DataFrame

from peerlens.functions.expressions import aliased_columns, over, percentage
from peerlens.operators.combine import full_outer_join_all, union_with_label
from peerlens.operators.ranking import top_per_group
from peerlens.operators.summaries import box_statistics, histogram
from peerlens.peers.benchmark import MIN_PEERS, peer_group_sizes
from peerlens.sources.scratch import materialize

# Both distributions are long-tailed, so the charts show only these ranges.
ROBUST_Z_RANGE = (-5, 20)
BOX_PLOT_RANGE = (0, 2000)


def layer_counts(raw: DataFrame, lines: DataFrame) -> DataFrame:
    """Return raw and cleaned row counts, distinct providers and total payment per year."""
    cleaned_aggs = aliased_columns(
        typed_rows="count(*)",
        distinct_providers="count(DISTINCT rendering_npi)",
        total_payment="sum(est_total_payment)",
    )
    layers = [
        raw.groupBy("source_year").agg(*aliased_columns(raw_rows="count(*)")),
        lines.groupBy("source_year").agg(*cleaned_aggs),
    ]
    return full_outer_join_all(layers, ["source_year"])


def missingness(lines: DataFrame) -> DataFrame:
    """Return a single row of missing-value counts for specialty, state, beneficiary count and payment."""
    return lines.selectExpr(
        "count(*) AS total_rows",
        "count(*) - count(provider_specialty) AS null_specialty",
        "count(*) - count_if(provider_state != '') AS null_state",
        "count(*) - count(total_beneficiaries) AS null_beneficiaries",
        "count(*) - count(avg_payment_amt) AS null_payment",
    )


def suppression_rate(lines: DataFrame) -> DataFrame:
    """Return the yearly count and percentage of service lines below the publisher's suppression threshold."""
    flagged_count = "count_if(is_near_suppression_threshold)"
    return lines.groupBy("source_year").agg(
        *aliased_columns(
            near_threshold_lines=flagged_count,
            total_lines="count(*)",
            pct=percentage(flagged_count, "count(*)"),
        )
    )


def top_groups(
    provider_year: DataFrame,
    year: int,
    top_by_payment: int = 15,
    top_by_providers: int = 10,
) -> DataFrame:
    """Return a year's top specialties and states by payment, and its top specialties by provider count."""
    totals = (
        provider_year.where(f"source_year = {year}")
        .selectExpr(
            """stack(3, 'specialty_payment', provider_specialty,
                        'state_payment', provider_state,
                        'specialty_providers', provider_specialty) AS (list_name, group_name)""",
            "provider_total_payment",
        )
        .where("group_name IS NOT NULL OR list_name = 'specialty_payment'")
        .groupBy("list_name", "group_name")
        .agg(
            *aliased_columns(
                total_payment="sum(provider_total_payment)", provider_count="count(*)"
            )
        )
    )
    order_by = "if(list_name = 'specialty_providers', provider_count, total_payment) DESC, group_name NULLS LAST"
    return (
        top_per_group(
            totals,
            ["list_name"],
            order_by,
            max(top_by_payment, top_by_providers),
            "list_rank",
        )
        .where(
            f"list_rank <= if(list_name = 'specialty_providers', {top_by_providers}, {top_by_payment})"
        )
        .select(
            "list_name", "list_rank", "group_name", "total_payment", "provider_count"
        )
    )


def payment_histogram(provider_year: DataFrame, year: int, bins: int = 60) -> DataFrame:
    """Return a log-scale histogram of total payment per provider for a year."""
    payments = materialize(
        provider_year.where(f"source_year = {year}").select("provider_total_payment")
    )
    counts = histogram(payments, "provider_total_payment", bins, logarithmic=True)
    return counts.withColumnRenamed("row_count", "provider_count")


def benchmark_histograms(
    benchmark: DataFrame, rank_bins: int = 50, z_bins: int = 80
) -> DataFrame:
    """Return histograms of percentile rank and robust z-score for rows with a reliable benchmark.

    Percentile ranks should be uniform, and robust z-scores should peak near 0 with a long right tail.
    """
    reliable = materialize(
        benchmark.where("benchmark_reliable").selectExpr(
            "percentile_rank_payment_per_beneficiary AS rank",
            "robust_z_payment_per_beneficiary AS z",
        )
    )
    return union_with_label(
        "metric",
        {
            "percentile_rank": histogram(reliable, "rank", rank_bins),
            "robust_z": histogram(
                reliable.where(reliable["z"].between(*ROBUST_Z_RANGE)), "z", z_bins
            ),
        },
    )


def peer_box_stats(
    provider_year: DataFrame, year: int, num_specialties: int = 10
) -> DataFrame:
    """Return box plot statistics of payment per beneficiary for a year's largest specialties, ranked by median."""
    providers = materialize(
        provider_year.where(
            f"source_year = {year} AND provider_specialty IS NOT NULL"
        ).selectExpr("provider_specialty", "payment_per_beneficiary AS cost")
    )
    sizes = providers.groupBy("provider_specialty").count()
    top_specialties = sizes.orderBy(sizes["count"].desc(), "provider_specialty").limit(
        num_specialties
    )
    plot_data = providers.where(providers["cost"].between(*BOX_PLOT_RANGE)).join(
        top_specialties, "provider_specialty", "left_semi"
    )
    box_stats = box_statistics(plot_data, ["provider_specialty"], "cost")
    return top_per_group(
        box_stats, [], "p50, provider_specialty", num_specialties, "median_order"
    ).selectExpr("provider_specialty", "median_order", *box_stats.columns[1:])


def benchmark_coverage(
    provider_year: DataFrame, min_peers: int = MIN_PEERS
) -> DataFrame:
    """Count peers by whether their group has at least `min_peers` members. Only the group sizes are needed."""
    groups = peer_group_sizes(provider_year).groupBy(
        *aliased_columns(benchmark_reliable=f"peer_group_size >= {min_peers}")
    )
    counts = groups.agg(*aliased_columns(row_count="sum(peer_group_size)"))
    return counts.select(
        "*", *aliased_columns(pct=percentage("row_count", f"sum(row_count) {over([])}"))
    )


def label_balance(df: DataFrame, label_column: str) -> DataFrame:
    """Return the row count and percentage of each class per year."""
    counts = df.groupBy("source_year", label_column).agg(
        *aliased_columns(row_count="count(*)")
    )
    return counts.select(
        "*",
        *aliased_columns(
            pct=percentage("row_count", f"sum(row_count) {over(['source_year'])}")
        ),
    )


def method_agreement(outliers: DataFrame) -> DataFrame:
    """Count flagged provider-years by the number of outlier rules triggered."""
    return outliers.groupBy("methods_triggered_count").agg(
        *aliased_columns(row_count="count(*)")
    )

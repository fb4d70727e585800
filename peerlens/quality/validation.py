"""Reconcile a published export with its source warehouse."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from peerlens.functions.expressions import literal, aliased_columns
from peerlens.operators.combine import melt, union_with_label, union_all
from peerlens.operators.reconcile import reconcile
from peerlens.plans.derived import REPORT_YEAR
from peerlens.sources import filesystem
from peerlens.star.evaluation import Star

# Absolute tolerances: payment totals may differ by a dollar; counts are integers and must match exactly.
PAYMENT_ALLOWANCE, COUNT_ALLOWANCE = 1.0, 1e-6

VALIDATED_TABLES = (
    "fact_provider_year",
    "dim_provider",
    "fact_specialty_year",
    "fact_state_year",
    "fact_procedure_year",
)

# Maps each slice kind to its (fact table, key column, payment column).
SLICES = {
    "specialty": (
        "fact_specialty_year",
        "provider_specialty",
        "specialty_total_payment",
    ),
    "state": ("fact_state_year", "provider_state", "state_total_payment"),
    "procedure": ("fact_procedure_year", "hcpcs_code", "total_payment"),
}


@dataclass(frozen=True)
class SpotChecks:
    """The slices whose payments are recomputed from a finer grain."""

    year: int = REPORT_YEAR
    specialty: str = "Cardiology"
    state: str = "CA"
    procedure: str = "99213"


def validate_export(
    warehouse: Star,
    lines: DataFrame,
    export: Star,
    spot_checks: SpotChecks = SpotChecks(),
) -> DataFrame:
    """Run eleven checks of the export against the warehouse and its cleaned `lines`, scanning each table once."""
    provider_count = "count(DISTINCT rendering_npi)"
    total_payment = "sum(provider_total_payment)"
    shared_aggs = {
        "fact_rows": "count(*)",
        "export_payment": total_payment,
        "measure_payment": total_payment,
        "measure_providers": provider_count,
        "year_payment": f"{total_payment} FILTER (WHERE source_year = {spot_checks.year})",
    }
    slice_filters = {
        kind: f"source_year = {spot_checks.year} AND {key} = {literal(getattr(spot_checks, kind))}"
        for kind, (_, key, _) in SLICES.items()
    }
    expected = [
        _aggregate_check_values(
            warehouse["provider_year"],
            {
                **shared_aggs,
                "dimension_providers": provider_count,
                "specialty_payment": f"{total_payment} FILTER (WHERE {slice_filters['specialty']})",
                "state_payment": f"{total_payment} FILTER (WHERE {slice_filters['state']})",
            },
        ),
        _aggregate_check_values(
            lines.where(slice_filters["procedure"]),
            {"procedure_payment": "sum(est_total_payment)"},
        ),
        _aggregate_check_values(
            warehouse["provider_outliers"], {"outlier_rows": "count(*)"}
        ),
        _aggregate_check_values(
            warehouse["provider_benchmark"],
            {"reliable_rows": "count_if(benchmark_reliable)"},
        ),
    ]
    flag_aggs = {
        "outlier_rows": "count_if(is_high_cost_outlier)",
        "reliable_rows": "count_if(benchmark_reliable)",
    }
    exported = [
        _aggregate_check_values(
            export["fact_provider_year"], {**shared_aggs, **flag_aggs}
        ),
        _aggregate_check_values(
            export["dim_provider"], {"dimension_providers": "count(*)"}
        ),
        *(
            _aggregate_check_values(
                export[fact].where(slice_filters[kind]),
                {f"{kind}_payment": f"sum({column})"},
            )
            for kind, (fact, _, column) in SLICES.items()
        ),
    ]
    tolerance = f"if(endswith(check_name, '_payment'), {literal(PAYMENT_ALLOWANCE)}, {literal(COUNT_ALLOWANCE)})"
    return reconcile(
        union_all(expected), union_all(exported), ["check_name"], tolerance
    )


def write_report(checks: DataFrame, path: str) -> bool:
    """Write the result of `validate_export` as a Markdown report, and return whether all checks passed."""
    rows = sorted(checks.collect())
    failed_checks = [row.check_name for row in rows if not row.passed]
    summary = (
        f"FAILED: {', '.join(failed_checks)}"
        if failed_checks
        else f"PASSED: all {len(rows)} checks"
    )
    table_rows = [
        f"| {row.check_name} | {_format_value(row.expected_value)} | {_format_value(row.exported_value)} | {row.passed} |"
        for row in rows
    ]
    report_lines = [
        "# Export validation",
        "",
        summary,
        "",
        "| check | warehouse | export | passed |",
        "|-|-:|-:|-|",
        *table_rows,
    ]
    filesystem.write_text(checks.sparkSession, path, "\n".join(report_lines) + "\n")
    return not failed_checks


def reconcile_slices(current: Star, export: Star) -> DataFrame:
    """Compare yearly payment totals for every specialty, state and procedure to find stale slices in the export."""

    def get_slice_payments(star: Star) -> DataFrame:
        slices = {
            kind: star[fact].selectExpr(
                f"{key} AS slice_key", "source_year", f"{column} AS value"
            )
            for kind, (fact, key, column) in SLICES.items()
        }
        return union_with_label("slice_kind", slices)

    join_keys = ["slice_kind", "slice_key", "source_year"]
    return reconcile(
        get_slice_payments(current),
        get_slice_payments(export),
        join_keys,
        literal(PAYMENT_ALLOWANCE),
    )


def _aggregate_check_values(df: DataFrame, aggregates: Mapping[str, str]) -> DataFrame:
    return melt(
        df.agg(*aliased_columns(**aggregates)),
        [],
        list(aggregates),
        "check_name",
        "double",
    )


def _format_value(value: float | None) -> str:
    return "none" if value is None else f"{value:,.2f}"

"""Warehouse tables derived on demand from a directory of input tables, for a single query.

The three classes differ in how much they precompute. Each can be used in place of an exported star schema.
"""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from peerlens.marts import lines, procedures, providers, segments
from peerlens.ml.scores import latest_model_metrics, predictions_from_stored_scores
from peerlens.peers.benchmark import BENEFICIARY_COST, provider_benchmark
from peerlens.peers.outliers import provider_outliers
from peerlens.sources.inputs import read_input
from peerlens.sources.scratch import materialize
from peerlens.star import tables

# Default year for single-year summaries and spot checks.
REPORT_YEAR = 2023

# Columns that nearly every provider-year query reads. They need only three of a service line's eight numeric columns.
CORE_COLUMNS = (
    *providers.PROVIDER_YEAR,
    *providers.SEGMENT_ATTRIBUTES,
    "provider_total_beneficiaries",
    "provider_total_services",
    "provider_total_payment",
    "payment_per_beneficiary",
)


class LazyTables:
    """Lazily evaluated tables, so Spark reads and computes only the columns that the query uses.

    Provider rows include only the given `attributes`. Medians and the peer benchmark require a scan of the data before
    they can be planned, so these fact tables omit them. `raw` overrides the raw table in `data_dir`.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        attributes: Sequence[str] = providers.SEGMENT_ATTRIBUTES,
        raw: DataFrame | None = None,
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.attributes = attributes
        self.raw = self.input("raw_service_lines") if raw is None else raw

    def input(self, name: str) -> DataFrame:
        return read_input(self.spark, self.data_dir, name)

    def __getitem__(self, name: str) -> DataFrame:
        return getattr(self, name)

    @cached_property
    def service_lines(self) -> DataFrame:
        return lines.service_lines(self.raw)

    @cached_property
    def provider_year(self) -> DataFrame:
        return providers.provider_year(self.service_lines, self.attributes)

    @cached_property
    def fact_provider_year(self) -> DataFrame:
        return self.provider_year

    @cached_property
    def fact_provider_service_year(self) -> DataFrame:
        return lines.provider_service_latest(self.service_lines)

    @cached_property
    def fact_specialty_year(self) -> DataFrame:
        return segments.specialty_totals(self.provider_year)

    @cached_property
    def fact_state_year(self) -> DataFrame:
        return segments.state_year(self.provider_year)

    @cached_property
    def fact_procedure_year(self) -> DataFrame:
        return procedures.procedure_totals(self.service_lines)

    @cached_property
    def fact_procedure_specialty_mix(self) -> DataFrame:
        return procedures.procedure_specialty_mix(self.service_lines)

    @cached_property
    def fact_model_predictions(self) -> DataFrame:
        return predictions_from_stored_scores(
            self.input("payment_forecasts"),
            self.input("high_cost_scores"),
            self.provider_year,
        )

    @cached_property
    def dim_model_metrics(self) -> DataFrame:
        return latest_model_metrics(materialize(self.fact_model_predictions))

    @cached_property
    def dim_provider(self) -> DataFrame:
        return tables.dim_provider(self.provider_year)

    @cached_property
    def dim_hcpcs(self) -> DataFrame:
        return tables.dim_hcpcs(self.fact_procedure_year)

    @cached_property
    def dim_geography(self) -> DataFrame:
        """Return the full lookup table. States without providers match no fact rows, so no filter is needed."""
        return self.input("state_regions")


class MaterializedTotals(LazyTables):
    """Materializes the provider-year table once, with the core and `extra` columns, for queries that reuse it."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        extra: Sequence[str] = (),
        raw: DataFrame | None = None,
    ):
        self.columns = {*CORE_COLUMNS, *extra}
        super().__init__(
            spark,
            data_dir,
            [name for name in providers.ATTRIBUTES if name in self.columns],
            raw,
        )

    @cached_property
    def provider_year(self) -> DataFrame:
        full_df = providers.provider_year(self.service_lines, self.attributes)
        return materialize(
            full_df.selectExpr(*sorted(self.columns, key=full_df.columns.index))
        )


class BenchmarkedTables(MaterializedTotals):
    """Adds the payment-per-beneficiary benchmark and outliers, and includes both in the provider fact table."""

    @cached_property
    def provider_benchmark(self) -> DataFrame:
        return provider_benchmark(self.provider_year, metrics=[BENEFICIARY_COST])

    @cached_property
    def provider_outliers(self) -> DataFrame:
        return provider_outliers(self.provider_benchmark)

    @cached_property
    def fact_provider_year(self) -> DataFrame:
        return tables.fact_provider_year(self.provider_year, self.provider_benchmark)

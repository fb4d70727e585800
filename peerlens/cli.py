"""Load claims files, build the warehouse, train the models, and publish and query the star schema."""

import argparse
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from peerlens.catalog import all_queries
from peerlens.ingest import loader, years
from peerlens.ingest.csv_files import CsvFile, csv_files_in, read_csv_files
from peerlens.ingest.deliveries import read_deliveries
from peerlens.ingest.landing import ingest_files
from peerlens.ml import models, training
from peerlens.ml.explanations import explain_scores
from peerlens.ml.features import FEATURE_BUILDERS
from peerlens.ml.scores import labels_from_benchmark
from peerlens.ml.specs import (
    DEFAULT_BOOSTING_PARAMS,
    HIGH_COST_MODEL,
    PAYMENT_MODEL,
    BoostingParams,
)
from peerlens.plans.incremental import update_provider_year
from peerlens.plans.refresh import refresh
from peerlens.plans.stored_scores import evaluate_scores, import_scores
from peerlens.plans.warehouse import CLEANED, Warehouse, build_analytical, build_cleaned
from peerlens.quality.validation import SpotChecks, validate_export, write_report
from peerlens.reports import pages
from peerlens.reports.refresh import refresh_report
from peerlens.session import build_session
from peerlens.sources.inputs import create_local_df, read_input, stream_input
from peerlens.sources.scratch import materialize
from peerlens.sources.table_store import TableStore, row_counts
from peerlens.star.drill_through import drill_through
from peerlens.star.evaluation import evaluate
from peerlens.star.export import export_star
from peerlens.star.selections import Filters, selections_from_filters
from peerlens.streaming import layers, providers, scores

MODELS = {"payment": PAYMENT_MODEL, "high-cost": HIGH_COST_MODEL}
PAGES = {
    "overview": lambda star, filters: _build_filtered_page(
        pages.overview, star, filters
    ),
    "trends": lambda star, filters: _build_filtered_page(pages.trends, star, filters),
    "providers": pages.provider_table,
    "provider-procedures": pages.provider_procedure_mix,
    "provider-scatter": pages.provider_scatter,
    "specialties": pages.specialty_table,
    "states": pages.geography_table,
    "outliers": pages.outlier_list,
    "procedures": pages.procedure_table,
    "procedure-specialties": pages.procedure_specialties,
    "procedure-states": pages.procedure_geography,
    "models": pages.model_table,
}
STREAM_INPUTS = {
    "raw": "deliveries",
    "cleaned": "raw_service_lines",
    "totals": "raw_service_lines",
    "outliers": "raw_service_lines",
    "score-quality": "high_cost_scores",
}
MAX_DISPLAY_ROWS = 50


def load_files(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load one year's CSV files, skipping those already loaded. Exits with status 1 if a file is rejected."""
    warehouse = Warehouse(spark, args.warehouse)
    files = [CsvFile(path, args.year, args.vintage) for path in args.files]
    files += [
        file
        for folder in args.folder
        for file in csv_files_in(spark, folder, args.year, args.vintage)
    ]
    if not files:
        raise SystemExit("there are no files to load")
    return ingest_files(
        warehouse.raw, warehouse.manifest, files, args.force, args.quoted_line_breaks
    )


def unused(spark: SparkSession, args: Namespace) -> DataFrame:
    """List raw table folders that hold replaced or rejected rows. They are safe to delete while no job is running."""
    folders = Warehouse(spark, args.warehouse).raw.unused_folders()
    return create_local_df(spark, [[folder] for folder in folders], "folder string")


def ingest(spark: SparkSession, args: Namespace) -> DataFrame:
    """Update the manifest and load full years, from landed deliveries or directly from the catalog's locations."""
    warehouse = Warehouse(spark, args.warehouse)
    catalog = years.read_catalog(spark, args.catalog)
    if args.landing:
        deliveries = read_deliveries(spark, args.landing)
    else:
        deliveries = read_csv_files(
            spark, years.get_release_files(catalog, args.years), args.quoted_line_breaks
        )
    return years.ingest_years(
        warehouse.raw,
        warehouse.manifest,
        deliveries,
        catalog,
        args.years,
        args.manifest_only,
    )


def clean(spark: SparkSession, args: Namespace) -> DataFrame:
    """Rebuild the cleaned table from the raw table."""
    return row_counts(
        {CLEANED: build_cleaned(Warehouse(spark, args.warehouse))}, by=["source_year"]
    )


def build(spark: SparkSession, args: Namespace) -> DataFrame:
    """Rebuild the eight analytical tables from the cleaned table."""
    return build_analytical(Warehouse(spark, args.warehouse, args.database))


def update(spark: SparkSession, args: Namespace) -> DataFrame:
    """Incrementally update the provider-year table from the raw table."""
    return row_counts(
        {"provider_year": update_provider_year(Warehouse(spark, args.warehouse))},
        by=["source_year"],
    )


def train(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train, save and evaluate both models."""
    warehouse = Warehouse(spark, args.warehouse)
    return training.train_models(
        warehouse, warehouse["provider_year"], BoostingParams(trees=args.trees)
    )


def score(spark: SparkSession, args: Namespace) -> DataFrame:
    """Score one year's providers with a saved model, or explain their scores."""
    warehouse = Warehouse(spark, args.warehouse)
    spec = MODELS[args.model]
    features = FEATURE_BUILDERS[spec](warehouse["provider_year"]).where(
        f"source_year = {args.year}"
    )
    return (explain_scores if args.explain else models.predictions)(
        spec, training.load_model(warehouse, spec), features
    )


def backtest(spark: SparkSession, args: Namespace) -> DataFrame:
    """Evaluate external scores against actuals. These scores replace the trained models' predictions."""
    warehouse = Warehouse(spark, args.warehouse)
    if args.input:
        read_table = partial(read_input, spark, args.input)
        import_scores(
            warehouse, read_table("payment_forecasts"), read_table("high_cost_scores")
        )
    return evaluate_scores(warehouse)


def export(spark: SparkSession, args: Namespace) -> DataFrame:
    """Publish the star schema as Parquet."""
    return export_star(
        Warehouse(spark, args.warehouse),
        TableStore(spark, args.export),
        _read_state_regions(spark, args),
    )


def validate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Reconcile the export with the warehouse and write a report. Exits with status 1 if a check fails."""
    warehouse = Warehouse(spark, args.warehouse)
    spot_checks = SpotChecks(args.year, args.specialty, args.state, args.procedure)
    checks = validate_export(
        warehouse, warehouse[CLEANED], TableStore(spark, args.export), spot_checks
    )
    write_report(checks, warehouse.path("validation_report.md"))
    return checks


def refresh_all(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load landed deliveries, rebuild every layer, retrain and publish."""
    stores = Warehouse(spark, args.warehouse), TableStore(spark, args.export)
    return refresh(
        *stores,
        read_deliveries(spark, args.landing),
        _read_state_regions(spark, args),
        BoostingParams(args.trees),
    )


def measure(spark: SparkSession, args: Namespace) -> DataFrame:
    """Evaluate measures on the export, with optional group-by attributes and filters."""
    return evaluate(
        TableStore(spark, args.export), args.measures, args.by, _parse_filters(args)
    )


def report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compute one of the report's tables from the export."""
    return PAGES[args.page](TableStore(spark, args.export), _parse_filters(args))


def look_up(spark: SparkSession, args: Namespace) -> DataFrame:
    """Look up exported rows by provider name, skipping most unrelated data."""
    names = create_local_df(
        spark, [[name] for name in args.names], "provider_name string"
    )
    return drill_through(TableStore(spark, args.export), args.fact, names)


def store_report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Materialize every report page's data from the export for each saved selection."""
    selections = spark.read.parquet(args.selections)
    return refresh_report(
        TableStore(spark, args.export), selections, TableStore(spark, args.report)
    )


def stream(spark: SparkSession, args: Namespace) -> DataFrame:
    """Update a table from a stream of input files. A restart resumes where the last run stopped."""
    input_stream = stream_input(
        spark, args.input, STREAM_INPUTS[args.stream], args.files_per_batch
    )
    match args.stream:
        case "cleaned":
            layers.start_cleaning_stream(
                input_stream, args.table, args.every
            ).awaitTermination()
            return layers.read_cleaned(spark, args.table)
        case "raw":
            read_lines = partial(read_input, spark, args.input, "delivery_lines")
            table = loader.raw_table(spark, args.table)
            query = layers.start_load_stream(
                input_stream, read_lines, table, args.every
            )
        case "totals":
            table = providers.totals_table(spark, args.table)
            query = providers.total_continuously(input_stream, table, args.every)
        case "outliers":
            table = providers.outliers_table(spark, args.table)
            query = providers.flag_continuously(input_stream, table, args.every)
        case _:
            if not args.warehouse:
                raise SystemExit("score-quality needs --warehouse for the true labels")
            labels = materialize(
                labels_from_benchmark(
                    Warehouse(spark, args.warehouse)["provider_benchmark"]
                )
            )
            table = scores.open_metrics_table(spark, args.table)
            query = scores.start_monitoring_stream(
                input_stream, labels, table, args.every
            )
    query.awaitTermination()
    return table.read()


def run_query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a built-in query on a folder of input tables, without a warehouse."""
    return all_queries()[args.name](spark, args.input)


OPTIONS = {
    "files": {"nargs": "*", "help": "headed CSV files"},
    "measures": {"nargs": "+", "help": "names from peerlens.star.measures"},
    "names": {"nargs": "+", "help": "providers' last or organization names"},
    "--fact": {
        "default": "fact_provider_service_year",
        "help": "a fact with rows for each provider",
    },
    "model": {"choices": MODELS},
    "page": {"choices": PAGES},
    "stream": {"choices": STREAM_INPUTS},
    "--warehouse": {"required": True, "help": "the warehouse folder"},
    "--export": {"required": True, "help": "the folder of the published star"},
    "--input": {"required": True, "help": "a folder of input tables"},
    "--landing": {
        "required": True,
        "help": "a folder with the deliveries and delivery_lines tables",
    },
    "--catalog": {
        "required": True,
        "help": "a Parquet table or CSV file of source_year and csv_location",
    },
    "--table": {"required": True, "help": "the folder of the table to keep current"},
    "--selections": {
        "required": True,
        "help": "a Parquet table of saved slicer selections",
    },
    "--report": {"required": True, "help": "the folder of the report's datasets"},
    "--year": {"required": True, "type": int},
    "--years": {"required": True, "type": int, "nargs": "+"},
    "--vintage": {"help": "the release label"},
    "--folder": {
        "action": "append",
        "default": [],
        "help": "load every CSV file in this folder; may be repeated",
    },
    "--quoted-line-breaks": {
        "action": "store_true",
        "help": "let quoted fields span lines",
    },
    "--database": {
        "help": "also keep the bucketed provider tables in this database of the session's catalog"
    },
    "--force": {
        "action": "store_true",
        "help": "load a file even if its checksum and year are unchanged",
    },
    "--manifest-only": {
        "action": "store_true",
        "help": "record the files without loading them",
    },
    "--explain": {
        "action": "store_true",
        "help": "give each feature's contribution to every score",
    },
    "--trees": {"type": int, "default": DEFAULT_BOOSTING_PARAMS.trees},
    "--state-regions": {
        "help": "a Parquet state lookup to use instead of the built-in one"
    },
    "--by": {"nargs": "+", "default": [], "metavar": "ATTRIBUTE"},
    "--filter": {
        "action": "append",
        "default": [],
        "metavar": "ATTRIBUTE=VALUE",
        "help": "may be repeated",
    },
    "--every": {
        "metavar": "INTERVAL",
        "help": "such as '5 minutes'; by default, catch up and stop",
    },
    "--files-per-batch": {"type": int},
    "--output": {
        "help": "a new folder to write the whole result to, instead of showing its first rows"
    },
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="peerlens", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *options: str, fail_if: str | None = None
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler, failure=fail_if, output=None)
        for option in options:
            subparser.add_argument(option, **OPTIONS[option])
        return subparser

    load_options = ("--warehouse", "--quoted-line-breaks")
    add_command(
        "load",
        load_files,
        "files",
        "--folder",
        "--year",
        "--vintage",
        "--force",
        *load_options,
        fail_if="status != 'ok'",
    )
    ingest_parser = add_command(
        "ingest", ingest, "--years", "--catalog", "--manifest-only", *load_options
    )
    ingest_parser.add_argument("--landing", help=OPTIONS["--landing"]["help"])
    add_command("unused", unused, "--warehouse", "--output")
    add_command("clean", clean, "--warehouse")
    add_command("build", build, "--warehouse", "--database")
    add_command("update", update, "--warehouse")
    add_command("train", train, "--warehouse", "--trees")
    add_command(
        "score", score, "model", "--year", "--warehouse", "--explain", "--output"
    )
    backtest_parser = add_command("backtest", backtest, "--warehouse")
    backtest_parser.add_argument(
        "--input",
        help="a folder with both tables of scores; by default, those given last time",
    )
    add_command("export", export, "--warehouse", "--export", "--state-regions")
    validate_parser = add_command(
        "validate", validate, "--warehouse", "--export", fail_if="NOT passed"
    )
    for name, default in vars(SpotChecks()).items():
        validate_parser.add_argument(
            f"--{name}",
            type=type(default),
            default=default,
            help=f"the {name} to spot-check",
        )
    add_command(
        "refresh",
        refresh_all,
        "--landing",
        "--warehouse",
        "--export",
        "--state-regions",
        "--trees",
    )
    add_command(
        "measure", measure, "measures", "--by", "--filter", "--export", "--output"
    )
    add_command("report", report, "page", "--filter", "--export", "--output")
    add_command("look-up", look_up, "names", "--fact", "--export", "--output")
    add_command("refresh-report", store_report, "--export", "--selections", "--report")
    stream_parser = add_command(
        "stream",
        stream,
        "stream",
        "--input",
        "--table",
        "--every",
        "--files-per-batch",
        "--output",
    )
    stream_parser.add_argument(
        "--warehouse", help="for score-quality: the warehouse that has the true labels"
    )
    add_command("query", run_query, "--input", "--output").add_argument(
        "name", choices=sorted(all_queries())
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("peerlens").setLevel(logging.INFO)
    result = args.run(build_session(), args)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(MAX_DISPLAY_ROWS, truncate=False)
    return int(bool(args.failure) and not result.where(args.failure).isEmpty())


def _read_state_regions(spark: SparkSession, args: Namespace) -> DataFrame | None:
    return spark.read.parquet(args.state_regions) if args.state_regions else None


def _build_filtered_page(
    build_page: Callable, star: TableStore, filters: Filters
) -> DataFrame:
    return build_page(star, selections_from_filters(star.spark, {0: filters})).drop(
        "selection_id"
    )


def _parse_filters(args: Namespace) -> Filters:
    filters: dict[str, list[str]] = {}
    for attribute, _, value in (
        filter_arg.partition("=") for filter_arg in args.filter
    ):
        filters.setdefault(attribute, []).append(value)
    return filters

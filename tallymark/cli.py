"""Data quality, cross-system reconciliation and sales analytics on Spark.

Each command runs one job, overwrites its tables under --base and prints its report.
"""

import inspect
import json
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from dataclasses import asdict
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession

from tallymark import registry
from tallymark.operators.drift import DriftLimits
from tallymark.operators.profiling import column_profile
from tallymark.plans.catalog.listings import export_catalog
from tallymark.plans.catalog.price_list import run_price_report
from tallymark.plans.customers.history import CustomerHistory
from tallymark.plans.landing import deliveries
from tallymark.plans.quality.incremental import IncrementalDailyMetrics
from tallymark.plans.quality.publishing import MAX_MISSING_RATIO, BillingPublisher
from tallymark.plans.quality.reconciliation import TOLERANCE
from tallymark.plans.quality.stages import QualityJob
from tallymark.plans.quality.systems import BILLING, SYSTEMS, System
from tallymark.plans.quality.trust import TrustWeights
from tallymark.plans.retail.analysis import run_analysis
from tallymark.plans.retail.star import Star
from tallymark.plans.shop.orders import run_analytics
from tallymark.plans.staff.bonuses import DEFAULT_SCHEME, BonusScheme, export_bonuses
from tallymark.sources.csv_files import read_csv, read_csv_infer_schema
from tallymark.sources.lake import Lake
from tallymark.sources.tables import CRM_CUSTOMERS, CRM_UPDATES
from tallymark.streaming.billing import run_billing_streams
from tallymark.streaming.watches import start_cdc_stream

Command = Callable[[SparkSession, Namespace], DataFrame | None]


def _source(text: str) -> tuple[str, str]:
    name, _, path = text.partition("=")
    system_names = [system.name for system in SYSTEMS]
    if name not in system_names or not path:
        raise ArgumentTypeError(
            f"expected SYSTEM=PATH with SYSTEM one of {', '.join(system_names)}"
        )
    return name, path


def _settings_option(settings_cls: type) -> dict[str, object]:
    """Build argparse kwargs for a JSON option that overrides fields of a settings dataclass."""

    def parse(text: str) -> object:
        try:
            return settings_cls(**json.loads(text))
        except (TypeError, ValueError) as error:
            raise ArgumentTypeError(error) from error

    defaults = json.dumps(asdict(settings_cls()))
    return {
        "type": parse,
        "default": settings_cls(),
        "metavar": "JSON",
        "help": f"changes to {defaults}",
    }


_OPTIONS = {
    "--base": {
        "required": True,
        "help": "the folder under which the job keeps its tables",
    },
    "--format": {
        "default": "parquet",
        "choices": ["parquet", "orc"],
        "help": "of stored tables",
    },
    "--input": {"required": True, "help": "a CSV file, or a folder of them"},
    "--data": {"required": True, "help": "the folder of Parquet input tables"},
    "--source": {
        "type": _source,
        "action": "append",
        "metavar": "SYSTEM=PATH",
        "help": "where a system's CSV files lie, if not in BASE/raw/SYSTEM",
    },
    "--single-line": {
        "dest": "multiline",
        "action": "store_false",
        "help": "no value holds a line break, which saves the pass that looks for one",
    },
    "--text-ids": {"action": "store_true", "help": "the systems' ids aren't numbers"},
    "--tolerance": {
        "type": float,
        "default": TOLERANCE,
        "help": "as a fraction of billing",
    },
    "--weights": _settings_option(TrustWeights),
    "--limits": _settings_option(DriftLimits),
    "--run-id": {"help": "give a stopped run's id again to continue it"},
    "--label": {
        "required": True,
        "help": "names the delivery, which then counts only once",
    },
    "--unique-keys": {"action": "store_true", "help": "keep one dimension row per id"},
    "--publish": {
        "metavar": "DATABASE",
        "help": "also store the star as catalog tables",
    },
    "--tag": {"default": DEFAULT_SCHEME.tag, "help": "marks the exported rows"},
    "--every": {
        "help": "keep running at an interval such as '5 minutes'; else catch up and stop"
    },
    "--max-missing": {
        "type": float,
        "default": MAX_MISSING_RATIO,
        "help": "share of rows without amount",
    },
    "--output": {
        "help": "store the whole result in OUTPUT/NAME, and its tables beside it"
    },
    "name": {
        "choices": registry.reports(),
        "metavar": "NAME",
        "help": "see the command 'list'",
    },
}
_LAKE_OPTIONS = ("--base", "--format")
_RAW_FILE_OPTIONS = ("--source", "--text-ids", "--single-line")

_COMMANDS: dict[Command, Sequence[str]] = {}


def _register_command(*options: str) -> Callable[[Command], Command]:
    def register(command: Command) -> Command:
        _COMMANDS[command] = options
        return command

    return register


def _create_lake(spark: SparkSession, args: Namespace) -> Lake:
    return Lake(spark, args.base, args.format)


def _get_source_systems(args: Namespace) -> list[System]:
    return [system.with_text_ids() if args.text_ids else system for system in SYSTEMS]


def _create_quality_job(
    spark: SparkSession, args: Namespace, tolerance: float = TOLERANCE
) -> QualityJob:
    paths = dict(args.source or ())
    return QualityJob(
        _create_lake(spark, args),
        paths,
        _get_source_systems(args),
        args.multiline,
        tolerance,
    )


@_register_command(*_LAKE_OPTIONS, *_RAW_FILE_OPTIONS)
def ingest(spark: SparkSession, args: Namespace) -> DataFrame:
    """Ingest the CRM, billing and analytics CSV files into bronze tables."""
    return _create_quality_job(spark, args).ingest()


@_register_command(*_LAKE_OPTIONS, "--text-ids")
def clean(spark: SparkSession, args: Namespace) -> DataFrame:
    """Check the bronze tables for schema drift and clean them into silver."""
    return QualityJob(
        _create_lake(spark, args), systems=_get_source_systems(args)
    ).clean()


@_register_command(*_LAKE_OPTIONS)
def compare(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compare the silver CRM and billing tables."""
    return QualityJob(_create_lake(spark, args)).compare()


@_register_command(*_LAKE_OPTIONS, "--tolerance")
def reconcile(spark: SparkSession, args: Namespace) -> DataFrame:
    """Reconcile the silver analytics and billing tables by date."""
    return QualityJob(_create_lake(spark, args), tolerance=args.tolerance).reconcile()


@_register_command(*_LAKE_OPTIONS)
def trace(spark: SparkSession, args: Namespace) -> DataFrame:
    """Trace each flagged date back to its source analytics and billing deliveries."""
    return (
        QualityJob(_create_lake(spark, args))
        .trace()
        .orderBy("date", "dataset", "delivery")
    )


@_register_command(*_LAKE_OPTIONS, *_RAW_FILE_OPTIONS, "--tolerance", "--run-id")
def quality(spark: SparkSession, args: Namespace) -> DataFrame:
    """Ingest, clean, compare and reconcile in one run."""
    return _create_quality_job(spark, args, args.tolerance).run(args.run_id)


@_register_command(*_LAKE_OPTIONS, "--tolerance", "--weights", "--limits")
def score(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compute and write billing volume drift, distribution drift and trust score from silver."""
    settings = {
        "tolerance": args.tolerance,
        "limits": args.limits,
        "weights": args.weights,
    }
    return QualityJob(_create_lake(spark, args), **settings).score()


@_register_command(*_LAKE_OPTIONS)
def quarantine(spark: SparkSession, args: Namespace) -> DataFrame:
    """Split silver billing into trusted and quarantined rows."""
    return QualityJob(_create_lake(spark, args)).quarantine().groupBy("verdict").count()


@_register_command(*_LAKE_OPTIONS, "--input", "--label", "--single-line")
def add_delivery(spark: SparkSession, args: Namespace) -> DataFrame:
    """Incrementally merge one billing delivery into the stored daily metrics."""
    delivery_df = read_csv(spark, args.input, BILLING.export.types, args.multiline)
    daily_metrics = IncrementalDailyMetrics(_create_lake(spark, args))
    daily_metrics.apply({args.label: BILLING.clean(delivery_df)})
    return daily_metrics.figures().orderBy("date", ascending=False)


@_register_command(
    *_LAKE_OPTIONS, "--input", "--label", "--max-missing", "--single-line"
)
def publish_billing(spark: SparkSession, args: Namespace) -> DataFrame:
    """Replace the published billing table with an export, unless too many amounts are missing."""
    export_df = read_csv(spark, args.input, BILLING.export.types, args.multiline)
    publisher = BillingPublisher(
        _create_lake(spark, args), max_missing=args.max_missing
    )
    publisher.refresh(BILLING.clean(export_df), args.label)
    return publisher.attempts()


@_register_command(*_LAKE_OPTIONS, "--data")
def merge_changes(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge each new CDC batch into the CRM table as a new version."""
    history = CustomerHistory(_create_lake(spark, args))
    history.start_from(CRM_CUSTOMERS.read(spark, args.data))
    history.merge_batches(CRM_UPDATES.read(spark, args.data))
    return history.describe()


@_register_command(*_LAKE_OPTIONS, "--input")
def landing(spark: SparkSession, args: Namespace) -> DataFrame:
    """Validate the branch files in INPUT/SYSTEM and load the billing files."""
    files = deliveries.read_landing_files(spark, args.input)
    return (
        deliveries.run_ingestion(_create_lake(spark, args), files)
        .groupBy("outcome")
        .count()
    )


@_register_command(
    *_LAKE_OPTIONS, "--input", "--unique-keys", "--publish", "--single-line"
)
def retail(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load the retail export into a star schema and write all retail reports."""
    lake = _create_lake(spark, args)
    control_totals = run_analysis(lake, args.input, args.unique_keys, args.multiline)
    if args.publish:
        Star.read(lake).publish(lake, args.publish)
    return control_totals


@_register_command(*_LAKE_OPTIONS, "--input", "--single-line")
def shop(spark: SparkSession, args: Namespace) -> DataFrame:
    """Clean the web shop's orders and report spend, revenue and active customers."""
    lake = _create_lake(spark, args)
    return lake.replace("shop/reports", run_analytics(lake, args.input, args.multiline))


@_register_command(*_LAKE_OPTIONS, "--input", "--single-line")
def catalog(spark: SparkSession, args: Namespace) -> DataFrame:
    """Clean fetched product listings, export them as a CSV catalog and profile it."""
    return column_profile(
        export_catalog(_create_lake(spark, args), args.input, args.multiline)
    )


@_register_command(*_LAKE_OPTIONS, "--input", "--single-line")
def prices(spark: SparkSession, args: Namespace) -> DataFrame:
    """Clean a price list and report prices by category."""
    return run_price_report(_create_lake(spark, args), args.input, args.multiline)


@_register_command(*_LAKE_OPTIONS, "--input", "--tag", "--single-line")
def bonuses(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compute and export bonuses from a staff file."""
    return export_bonuses(
        _create_lake(spark, args), args.input, BonusScheme(tag=args.tag), args.multiline
    )


@_register_command("--input", "--single-line")
def profile(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show the inferred types and missing values of any CSV file."""
    return column_profile(read_csv_infer_schema(spark, args.input, args.multiline))


@_register_command("name", "--data", "--output")
def report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a built-in report on a directory of input tables."""
    report_fn = registry.reports()[args.name]
    if args.output is None:
        return report_fn(spark, args.data)
    options = (
        {"base": args.output}
        if "base" in inspect.signature(report_fn).parameters
        else {}
    )
    return Lake(spark, args.output).replace(
        args.name, report_fn(spark, args.data, **options)
    )


@_register_command(*_LAKE_OPTIONS, "--input", "--every", "--single-line")
def stream_billing(spark: SparkSession, args: Namespace) -> None:
    """Stream billing CSV files through bronze and silver into the quality monitors.

    The monitors compare billing against the batch job's silver CRM and analytics tables.
    """
    run_billing_streams(
        _create_lake(spark, args), args.input, args.every, args.multiline
    )


@_register_command(*_LAKE_OPTIONS, "--data", "--every")
def stream_changes(spark: SparkSession, args: Namespace) -> None:
    """Stream the CRM CDC feed into the stored CRM table."""
    history = CustomerHistory(_create_lake(spark, args))
    history.start_from(CRM_CUSTOMERS.read(spark, args.data))
    changes_df = CRM_UPDATES.stream(spark, args.data)
    start_cdc_stream(history, changes_df, args.every).awaitTermination()


def _list_reports() -> None:
    by_module = groupby(registry.reports().values(), inspect.getmodule)
    for module, functions in by_module:
        print(f"\n{module.__doc__}")
        for function in functions:
            print(f"  {function.__name__:30}{function.__doc__}")


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser("tallymark", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="List the ready-made reports.").set_defaults(
        command=None
    )
    for command, options in _COMMANDS.items():
        name = command.__name__.replace("_", "-")
        docstring = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )
        subparser.set_defaults(command=command)
        subparser.add_argument(
            "--show", type=int, default=30, help="rows of the report to print"
        )
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. The cluster and Spark configuration come from ``spark-submit``."""
    args = _build_parser().parse_args(argv)
    if args.command is None:
        _list_reports()
        return
    result = args.command(SparkSession.builder.appName("tallymark").getOrCreate(), args)
    if result is not None:
        result.show(args.show, truncate=False)

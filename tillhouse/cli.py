"""Build a retail lake, apply corrections to it, query it, or run a streaming job beside it."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.catalog import all_queries, all_streams
from tillhouse.operators.frames import union_labelled
from tillhouse.operators.profile import verdicts
from tillhouse.plans.deliveries import apply_deliveries
from tillhouse.plans.increments import load_landed_sales
from tillhouse.plans.landing import first_occurrences, read_feed
from tillhouse.plans.layers import build_lake, read_profiles, run_stage
from tillhouse.plans.recovery import recover_late_products, recovered_totals
from tillhouse.quality.reconciliation import malformed_records
from tillhouse.schema import PRODUCTS, SALES_UPDATES_SCHEMA
from tillhouse.session import create_local_session
from tillhouse.sources.lake import BRONZE, GOLD, LAYERS, Lake
from tillhouse.sources.parquet import read_table

# Argument converters by parameter type annotation. Other types are left as strings.
_ARGUMENT_TYPES = {
    date: date.fromisoformat,
    date | None: date.fromisoformat,
    int: int,
    float: float,
}
_MAX_REPORT_ROWS = 1000


def _print_report(report: DataFrame) -> None:
    report.show(_MAX_REPORT_ROWS, truncate=False)


def _get_parameters(function: Callable) -> list[inspect.Parameter]:
    """Return the function's parameters, excluding the leading Spark session."""
    return list(inspect.signature(function).parameters.values())[1:]


def _call_chosen_function(spark: SparkSession, arguments: argparse.Namespace):
    names = [parameter.name for parameter in _get_parameters(arguments.function)]
    return arguments.function(
        spark, **{name: getattr(arguments, name) for name in names}
    )


def _handle_build(spark: SparkSession, arguments: argparse.Namespace) -> None:
    lake = Lake(spark, arguments.lake)
    written_layers = build_lake(
        arguments.exports,
        lake,
        arguments.as_of,
        resume=arguments.resume,
        quarantine=arguments.quarantine,
        multiline=not arguments.single_line,
    )
    print(f"layers written: {', '.join(written_layers) or 'none'}")
    print(f"malformed CSV records: {malformed_records(lake.read(BRONZE)).count()}")
    status = verdicts(
        union_labelled(read_profiles(lake), "stage"), by=["stage", "table_name"]
    )
    _print_report(status.orderBy(status.stage.desc(), "table_name"))


def _handle_stage(spark: SparkSession, arguments: argparse.Namespace) -> None:
    lake = Lake(spark, arguments.lake)
    multiline = not arguments.single_line
    run_stage(
        lake,
        arguments.layer,
        arguments.as_of,
        arguments.exports,
        arguments.quarantine,
        multiline,
    )


def _handle_load(spark: SparkSession, arguments: argparse.Namespace) -> None:
    loaded = load_landed_sales(
        spark, arguments.landing, arguments.lake, arguments.cutoff, arguments.as_of
    )
    _print_report(loaded.orderBy("delivered_on", "file_name"))


def _handle_recover(spark: SparkSession, arguments: argparse.Namespace) -> None:
    lake = Lake(spark, arguments.lake)
    recover_late_products(
        lake, first_occurrences(read_feed(spark, arguments.landing, PRODUCTS), PRODUCTS)
    )
    if not lake.is_finished(GOLD):
        run_stage(lake, GOLD, arguments.as_of)
    _print_report(recovered_totals(lake).orderBy("revenue_recovered", ascending=False))


def _handle_correct(spark: SparkSession, arguments: argparse.Namespace) -> None:
    updates = read_table(spark, arguments.updates, SALES_UPDATES_SCHEMA)
    months = apply_deliveries(Lake(spark, arguments.lake), updates, arguments.target)
    _print_report(months.filter("rewritten").orderBy("sale_year", "sale_month"))


def _handle_query(spark: SparkSession, arguments: argparse.Namespace) -> None:
    result = _call_chosen_function(spark, arguments)
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show(arguments.rows, truncate=40)


def _handle_stream(spark: SparkSession, arguments: argparse.Namespace) -> None:
    _call_chosen_function(spark, arguments).awaitTermination()


def _add_subcommands(
    parser: argparse.ArgumentParser, functions: Mapping[str, Callable]
) -> list[argparse.ArgumentParser]:
    """Add a subcommand per function. Parameters with a default become its options."""
    subparsers = parser.add_subparsers(required=True, metavar="NAME")
    added_parsers = []
    for name, function in functions.items():
        description = inspect.getdoc(function)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            epilog=inspect.getmodule(function).__doc__,
        )
        subparser.set_defaults(function=function)
        for parameter in _get_parameters(function):
            converter = _ARGUMENT_TYPES.get(parameter.annotation, str)
            if parameter.default is parameter.empty:
                subparser.add_argument(parameter.name, type=converter)
            else:
                option = f"--{parameter.name.replace('_', '-')}"
                subparser.add_argument(
                    option,
                    type=converter,
                    default=parameter.default,
                    help="default: %(default)s",
                )
        added_parsers.append(subparser)
    return added_parsers


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillhouse", description=__doc__)
    parser.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="use a session tuned for this one machine",
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    build = commands.add_parser(
        "build", help="take CSV exports through Bronze and Silver to Gold"
    )
    build.add_argument("exports", help="folder with one <table>.csv per table")
    build.add_argument("lake", help="folder for the layers")
    build.add_argument(
        "--resume", action="store_true", help="keep the layers that are finished"
    )
    build.set_defaults(run=_handle_build)

    stage = commands.add_parser(
        "stage", help="build one layer again from the stored one before it"
    )
    stage.add_argument("layer", choices=LAYERS)
    stage.add_argument("lake", help="folder of the layers")
    stage.add_argument(
        "--exports", help="for Bronze: folder with one <table>.csv per table"
    )
    stage.add_argument(
        "--as-of", type=date.fromisoformat, help="for Gold: date for product ages"
    )
    stage.set_defaults(run=_handle_stage)
    for command in (build, stage):
        command.add_argument(
            "--quarantine", action="store_true", help="store rejected rows with reasons"
        )
        command.add_argument(
            "--single-line",
            action="store_true",
            help="no value holds a line break, so large files can be split",
        )

    load = commands.add_parser(
        "load", help="take newly landed sales files through all layers"
    )
    load.add_argument(
        "--cutoff",
        type=date.fromisoformat,
        help="only files that arrived before this date",
    )
    load.set_defaults(run=_handle_load)
    recover = commands.add_parser(
        "recover", help="admit late products and win back their sales and claims"
    )
    recover.set_defaults(run=_handle_recover)
    for command in (load, recover):
        command.add_argument(
            "landing",
            help="folder with the landed lines and the log of their deliveries",
        )
        command.add_argument("lake", help="folder of a finished lake")
    for command in (build, load, recover):
        command.add_argument(
            "--as-of",
            type=date.fromisoformat,
            required=True,
            help="date for product ages",
        )

    correct = commands.add_parser(
        "correct", help="apply late and corrected sale lines without a rebuild"
    )
    correct.add_argument("lake", help="folder of a finished lake")
    correct.add_argument(
        "updates", help="Parquet table of raw sale lines with a batch_no"
    )
    correct.add_argument(
        "target",
        help="folder for the versioned Silver sales and the monthly Gold sales",
    )
    correct.set_defaults(run=_handle_correct)

    query = commands.add_parser("query", help="run a query; 'query --help' lists them")
    query.set_defaults(run=_handle_query)
    for subparser in _add_subcommands(query, all_queries()):
        subparser.add_argument(
            "--output", help="write the whole result to this new Parquet folder"
        )
        subparser.add_argument(
            "--rows", type=int, default=20, help="rows to print without --output"
        )

    stream = commands.add_parser(
        "stream", help="run a streaming job; 'stream --help' lists them"
    )
    stream.set_defaults(run=_handle_stream)
    _add_subcommands(stream, all_streams())
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command, using the spark-submit session unless --local is given."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    spark = (
        create_local_session(arguments.local)
        if arguments.local
        else SparkSession.builder.getOrCreate()
    )
    arguments.run(spark, arguments)

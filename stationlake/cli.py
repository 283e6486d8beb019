"""Command-line interface: one subcommand per job, with the job's parameters as options."""

import argparse
import collections.abc
import dataclasses
import inspect
import json
import logging
import sys
import types
import typing
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from stationlake.errors import PublishConflictError, validate_choices
from stationlake.jobs import discover_jobs
from stationlake.plans.predictions import import_forecast_document
from stationlake.session import build_session
from stationlake.sources.warehouse import Warehouse

_TYPE_PARSERS = {date: date.fromisoformat, datetime: datetime.fromisoformat}
_DIRECTORY_ARGUMENTS = ("output_dir", "model_dir", "report_dir")

_HELP = {
    "data_dir": "folder of the source tables, one <table>.parquet each",
    "output_dir": "folder to publish to; without one, what the job writes is gone when it ends",
    "input_path": "input as CSV or .parquet, instead of the table in the data folder",
    "history_path": "hourly history as CSV or .parquet, instead of the table in the data folder",
    "mapping_path": "station mapping as JSON or .parquet, instead of the table in the data folder",
    "model_dir": "folder of the saved models",
    "report_dir": "folder to publish the JSON report to, instead of beside the other output",
    "from_date": "ignore sessions that start before this UTC day",
    "source_dir": "folder in which the stream's files arrive",
    "source_format": "parquet, or json for one row per line",
    "checkpoint_dir": "restart folder of the stream",
    "follow": "keep watching for files instead of ending when all are read",
    "max_files_per_batch": "work off a backlog in steps of this many files",
    "refresh_seconds": "how often a following stream looks for files",
    "now": "the present moment; a stream that watches for timeouts takes none to follow its log's clock",
    "today": "the last UTC day to report on",
    "log_start": "when the gateway's log begins",
    "log_end": "when the gateway's log ends",
    "batch_no": "the session batch",
    "batch_id": "the id under which the forecasts are published",
    "calendar_timezone": "the time zone of the hour, weekday and month features",
    "output_timezone": "the time zone in which the document states its times",
    "max_trees": "the number of boosting rounds",
    "learning_rate": "the weight of each further tree",
    "max_depth": "the levels of a tree",
    "stop_early": "end boosting once the validation error stops falling",
    "station_indicators": "also give the model one 0/1 feature per station",
    "with_model_input": "add the assembled feature vector",
    "catalogue_path": "Parquet table of membership cards, instead of the standard ones",
    "must_pass": "fail if there is any finding",
    "limit": "the length of each list",
    "published_dir": "output folder of an earlier job",
    "document_path": "forecast document: a JSON file, or the folder that a job published",
}


def read_published(spark: SparkSession, published_dir: str, table: str) -> DataFrame:
    """Show the current rows of a published table, or export them as plain Parquet for other tools."""
    warehouse = Warehouse(spark, published_dir)
    validate_choices("table", [table], warehouse.table_names())
    return warehouse.read(table)


def import_forecast(
    spark: SparkSession, data_dir: str, output_dir: str, document_path: str
) -> DataFrame:
    """Import a forecast document into ``prediction`` atomically and idempotently, and return row counts per batch."""
    warehouse = Warehouse(spark, output_dir, data_dir)
    import_forecast_document(
        warehouse,
        document_path,
        *map(warehouse.read, ("charging_station", "charging_pile")),
    )
    return warehouse.read("prediction").groupBy("batch_id").count()


def main(argv: Sequence[str] | None = None) -> int:
    """Run a job and print its output paths. Return 1 on invalid input, invalid arguments or a publish conflict."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(
        level=logging.WARNING, format="%(levelname)s %(name)s: %(message)s"
    )
    spark = SparkSession.getActiveSession() or build_session(options["master"])
    try:
        _output_result(
            options["job"](spark, **_build_arguments(options["job"], options)), options
        )
    except (ValueError, PublishConflictError) as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    for directory in dict.fromkeys(
        options[name] for name in _DIRECTORY_ARGUMENTS if options.get(name)
    ):
        print(json.dumps(Warehouse(spark, directory).folders(), indent=2))
    return 0


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser from the job signatures so the two stay in sync."""
    parser = argparse.ArgumentParser(
        prog="stationlake", description="Jobs for a vehicle-charging network."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    tools = {tool.__name__: tool for tool in (read_published, import_forecast)}
    for name, job in sorted((discover_jobs() | tools).items()):
        doc = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name,
            help=doc.splitlines()[0],
            description=doc,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(job=job)
        _add_options(subparser, job)
        subparser.add_argument(
            "--result", help="also write the job's result as Parquet to this new folder"
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            help="how many result rows to print (default: 20)",
        )
        subparser.add_argument(
            "--master",
            help="Spark master, unless spark-submit or the Spark defaults name one",
        )
    return parser


def _get_parameters(target: Callable) -> list[inspect.Parameter]:
    return [
        parameter
        for name, parameter in inspect.signature(target).parameters.items()
        if name != "spark"
    ]


def _add_options(parser: argparse.ArgumentParser, target: Callable) -> None:
    for parameter in _get_parameters(target):
        if dataclasses.is_dataclass(parameter.annotation):
            _add_options(parser, parameter.annotation)
            continue
        required = parameter.default is parameter.empty
        default_help = (
            ""
            if required or parameter.default in (None, ())
            else f" (default: {parameter.default})"
        )
        parser.add_argument(
            f"--{parameter.name.replace('_', '-')}",
            required=required,
            default=parameter.default,
            help=_HELP.get(parameter.name, parameter.name.replace("_", " "))
            + default_help,
            **_get_type_options(parameter.annotation),
        )


def _get_type_options(annotation) -> dict:
    """Return the ``add_argument`` options for a type annotation. Optional types parse ``none`` as ``None``."""
    if annotation is bool:
        return {"action": argparse.BooleanOptionalAction}
    origin, (value_type, *_) = typing.get_origin(annotation), typing.get_args(
        annotation
    ) or (annotation,)
    parse = _TYPE_PARSERS.get(value_type, value_type)
    if origin is collections.abc.Sequence:
        return {"type": parse, "nargs": "+"}
    if origin in (types.UnionType, typing.Union):
        return {"type": lambda text: None if text == "none" else parse(text)}
    return {"type": parse}


def _build_arguments(target: Callable, options: dict) -> dict:
    def resolve_argument(parameter: inspect.Parameter):
        cls = parameter.annotation
        return (
            cls(**_build_arguments(cls, options))
            if dataclasses.is_dataclass(cls)
            else options[parameter.name]
        )

    return {
        parameter.name: resolve_argument(parameter)
        for parameter in _get_parameters(target)
    }


def _output_result(result_df: DataFrame, options: dict) -> None:
    if options["result"]:
        result_df.write.parquet(options["result"])
        result_df = result_df.sparkSession.read.parquet(options["result"])
    if options["show"]:
        result_df.show(options["show"], truncate=40)

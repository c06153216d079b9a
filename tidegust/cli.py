"""The command line: list the queries, run one, or follow live feeds with a streaming job."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from tidegust.catalog import Catalog
from tidegust.functions.times import SECOND, parse_duration
from tidegust.plans.event_table import EventTable
from tidegust.queries import all_queries
from tidegust.queries.inputs import RAIN_THRESHOLD, WIND_THRESHOLD
from tidegust.runtime import build_session
from tidegust.sources.tables import TableFolder
from tidegust.streaming.bins import BinStream
from tidegust.streaming.detectors import RateStream, RuleStream, SustainedStream
from tidegust.streaming.feeds import read_live_feeds
from tidegust.streaming.ingest import PointStream, ReadingStream
from tidegust.streaming.job import StreamJob
from tidegust.streaming.monitors import AlertStream, LatestReadingStream

STREAM_JOBS: dict[str, Callable[[SparkSession, str, Catalog], StreamJob]] = {
    "wind": lambda spark, output_dir, catalog: SustainedStream(
        spark, output_dir, catalog.only("wind"), WIND_THRESHOLD
    ),
    "rain": lambda spark, output_dir, catalog: RateStream(
        spark, output_dir, catalog.only("rain"), RAIN_THRESHOLD
    ),
    "points": lambda spark, output_dir, catalog: PointStream(
        spark, output_dir, catalog, EventTable(spark, f"{output_dir}/events")
    ),
    "readings": ReadingStream,
    "bins": BinStream,
    "alerts": AlertStream,
    "board": LatestReadingStream,
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tidegust").setLevel(logging.INFO)
    try:
        arguments.action(arguments)
    except ValueError as error:
        parser.error(str(error))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tidegust", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    list_parser = subparsers.add_parser(
        "list", help="show the queries and their settings"
    )
    list_parser.set_defaults(action=_list_queries)

    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--data", required=True, help="folder that holds the input tables"
    )
    common_parser.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )

    run_parser = subparsers.add_parser(
        "run", parents=[common_parser], help="run a query"
    )
    run_parser.add_argument("query", choices=all_queries(), metavar="QUERY")
    run_parser.add_argument(
        "--set",
        type=_parse_setting,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a setting of the query, as text or JSON; as_of is the present unless set",
    )
    run_parser.add_argument(
        "--save", metavar="FOLDER", help="write the result to this new folder"
    )
    run_parser.add_argument(
        "--format", default="parquet", help="format of the saved result"
    )
    run_parser.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="rows to print otherwise"
    )
    run_parser.set_defaults(action=_run_query)

    follow_parser = subparsers.add_parser(
        "follow", parents=[common_parser], help="follow live feeds"
    )
    follow_parser.add_argument("job", choices=["rules", *STREAM_JOBS])
    follow_parser.add_argument(
        "--output", required=True, help="folder for the job's tables"
    )
    follow_parser.add_argument(
        "--every", help="batch interval such as 5m; without it, catch up and stop"
    )
    follow_parser.add_argument("--files-per-batch", type=int)
    follow_parser.add_argument(
        "--retune",
        action="store_true",
        help="for rules: take up changed thresholds and labels, for past events too",
    )
    follow_parser.add_argument(
        "--forget-after",
        metavar="DURATION",
        help="for rules: drop state this long after it has left its rule's lookback",
    )
    follow_parser.set_defaults(action=_run_stream)
    return parser


def _parse_setting(text: str) -> tuple[str, object]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _get_query_defaults(query: Callable) -> dict[str, object]:
    parameters = inspect.signature(query).parameters.values()
    defaults = {
        param.name: param.default
        for param in parameters
        if param.default is not param.empty
    }
    # Default as_of to now so scheduled runs that omit it don't keep recomputing the same days.
    return defaults | ({"as_of": "now"} if "as_of" in defaults else {})


def _list_queries(_: argparse.Namespace) -> None:
    for name, query in all_queries().items():
        settings = ", ".join(
            f"{setting}={value!r}"
            for setting, value in _get_query_defaults(query).items()
        )
        print(f"{name}({settings})\n    {inspect.getdoc(query).splitlines()[0]}")


def _run_query(arguments: argparse.Namespace) -> None:
    query = all_queries()[arguments.query]
    settings = dict(arguments.set)
    if unknown_settings := settings.keys() - _get_query_defaults(query).keys():
        raise ValueError(
            f"{arguments.query} has no setting {', '.join(sorted(unknown_settings))}"
        )
    result = query(
        build_session(arguments.master),
        arguments.data,
        **_get_query_defaults(query) | settings,
    )
    if arguments.save:
        result.write.save(arguments.save, arguments.format)
    else:
        result.show(arguments.show, truncate=False)


def _run_stream(arguments: argparse.Namespace) -> None:
    if arguments.job != "rules" and (arguments.retune or arguments.forget_after):
        raise ValueError("only the rules job can be retuned or forget")
    trigger = {}
    if arguments.every:
        trigger["processingTime"] = (
            f"{parse_duration(arguments.every) // SECOND} seconds"
        )
    tables = TableFolder(build_session(arguments.master), arguments.data)
    job_args = (tables.spark, arguments.output, tables.catalog())
    if arguments.job == "rules":
        rule_options = {
            "forget_after": arguments.forget_after,
            "retune": arguments.retune,
        }
        job = RuleStream(*job_args, tables["detection_rules"], **rule_options)
    else:
        job = STREAM_JOBS[arguments.job](*job_args)
    feeds = read_live_feeds(tables, job.inputs, arguments.files_per_batch)
    job.start(feeds, **trigger).awaitTermination()

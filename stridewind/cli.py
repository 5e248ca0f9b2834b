"""Command-line interface: ``python -m stridewind``, or ``spark-submit stridewind/__main__.py`` on a cluster."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import SparkSession

from stridewind import catalog
from stridewind.plans.core import reconcile
from stridewind.plans.core.connections import Connections
from stridewind.plans.core.consumers import Consumers, Options
from stridewind.plans.core.deployment import Deployment
from stridewind.plans.core.erasure import erase_wearers
from stridewind.plans.ingest.motion_logs import (
    convert_to_json_lines,
    read_samples,
    serialise_samples,
)
from stridewind.plans.ingest.progress import estimate_batch_count, publish_in_batches
from stridewind.plans.ingest.watching import FeedOptions
from stridewind.plans.ingest.weather_exports import (
    ExportFormat,
    read_readings,
    serialise_readings,
)
from stridewind.session import build_session
from stridewind.streaming.closing import WALL_CLOCK, Clock


def _list_queries(_: argparse.Namespace) -> None:
    for domain in catalog.DOMAINS:
        print(domain)
        for name, query in catalog.get_domain_queries(domain).items():
            print(f"  {name:28}{inspect.getdoc(query).splitlines()[0]}")


def _describe(args: argparse.Namespace) -> None:
    print(inspect.getdoc(catalog.all_queries()[args.query]))


def _run(args: argparse.Namespace) -> None:
    result = catalog.all_queries()[args.query](build_session(), args.data_dir)
    if args.output:
        result.write.format(args.format).save(args.output)
    else:
        result.show()


def _export_format(args: argparse.Namespace) -> ExportFormat:
    return ExportFormat(delimiter=args.delimiter, multi_line=args.multi_line)


def _launch(args: argparse.Namespace) -> None:
    clock = (
        WALL_CLOCK
        if args.lateness is None
        else Clock(lateness=timedelta(seconds=args.lateness))
    )
    options = Options(
        clock,
        timedelta(seconds=args.window),
        args.final_only,
        args.strict,
        args.erasable,
    )
    feed_options = FeedOptions(args.row_cap, args.batch_bytes, _export_format(args))
    deployment = Deployment(
        build_session(),
        args.motion_logs,
        args.weather_exports,
        args.folder,
        options,
        feed_options,
    )
    if args.until == "caught-up":
        deployment.catch_up()
    elif args.until == "finished":
        deployment.finish()
    else:
        deployment.start(timedelta(seconds=args.interval))
        deployment.wait()
        deployment.stop()


def _stop(args: argparse.Namespace) -> None:
    Deployment.request_stop(build_session(), args.folder)


def _discover_consumers(spark: SparkSession, deployment_dir: str) -> Consumers:
    for output, sink in Connections.from_session(spark).sinks().items():
        print(
            f"{output} is delivered through the {sink.target.format} connector, so it is empty here; query it there"
        )
    return Consumers.found_in(spark, deployment_dir)


def _status(args: argparse.Namespace) -> None:
    reconcile.count_messages_per_job(
        _discover_consumers(build_session(), args.folder)
    ).show()


def _sql(args: argparse.Namespace) -> None:
    spark = build_session()
    _discover_consumers(spark, args.folder).create_views()
    spark.sql(args.statement).show(args.rows, truncate=False)


def _erase(args: argparse.Namespace) -> None:
    report = erase_wearers(
        Consumers.found_in(build_session(), args.folder),
        lambda usid: usid.isin(args.usid),
    )
    print(
        f"rows removed: {report.removed}; payloads too broken to attribute: {report.unattributable}"
    )
    for stale_dir in report.leftovers:
        print(f"delete this superseded folder to complete the erasure: {stale_dir}")


def _publish(args: argparse.Namespace) -> None:
    spark = build_session()
    topic = Connections.from_session(spark).topic(spark, args.feed, args.folder)
    if args.feed == "motion":
        payloads = serialise_samples(read_samples(spark, args.source, args.row_cap))
    else:
        payloads = serialise_readings(
            read_readings(spark, args.source, args.row_cap, _export_format(args))
        )
    published = 0
    for published in publish_in_batches(
        payloads, topic, estimate_batch_count(spark, args.source, args.batch_bytes)
    ):
        print(f"{published} messages so far", flush=True)
    print(f"published {published} messages")


def _convert(args: argparse.Namespace) -> None:
    convert_to_json_lines(build_session(), args.motion_logs, args.target, args.file_cap)


def _add_feed_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--row-cap", type=int, help="end a feed after this many rows")
    parser.add_argument(
        "--delimiter", default=",", help="what separates the cells of a weather export"
    )
    parser.add_argument(
        "--multi-line",
        action="store_true",
        help="allow line breaks in quoted weather cells",
    )


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="stridewind")
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, action: Callable[[argparse.Namespace], None], help_text: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(action=action)
        return subparser

    add_command("list", _list_queries, "list the ready-made queries")

    describe = add_command("describe", _describe, "say what a ready-made query returns")
    describe.add_argument("query", choices=catalog.all_queries(), metavar="query")

    run = add_command("run", _run, "run one query over a folder of recorded tables")
    run.add_argument("query", choices=catalog.all_queries(), metavar="query")
    run.add_argument("data_dir")
    run.add_argument(
        "--output",
        help="a new folder for the result; without it the first rows are shown",
    )
    run.add_argument("--format", default="parquet")

    launch = add_command("launch", _launch, "run both feeds and all their consumers")
    launch.add_argument("motion_logs")
    launch.add_argument("weather_exports")
    launch.add_argument("folder", help="where topics, tables and checkpoints are kept")
    launch.add_argument(
        "--until", choices=["stopped", "caught-up", "finished"], default="stopped"
    )
    launch.add_argument(
        "--lateness",
        type=float,
        help="go by the topic's own times, waiting this many seconds",
    )
    launch.add_argument("--window", type=float, default=60, help="seconds per window")
    launch.add_argument(
        "--interval", type=float, default=5, help="seconds between batches"
    )
    launch.add_argument(
        "--batch-bytes",
        type=int,
        help="work off a backlog in batches of about this size",
    )
    launch.add_argument(
        "--final-only",
        action="store_true",
        help="write motion windows only once they close",
    )
    launch.add_argument(
        "--strict", action="store_true", help="fail on an undecodable message"
    )
    launch.add_argument(
        "--erasable",
        action="store_true",
        help="keep the outputs so that wearers can be erased",
    )
    _add_feed_arguments(launch)

    stop = add_command(
        "stop", _stop, "ask a running deployment to stop after its current batches"
    )
    stop.add_argument("folder")

    status = add_command(
        "status",
        _status,
        "count the messages that each of a deployment's tables accounts for",
    )
    status.add_argument("folder")

    sql = add_command(
        "sql",
        _sql,
        "query a deployment's tables, which are views under their own names",
    )
    sql.add_argument("folder")
    sql.add_argument("statement")
    sql.add_argument("--rows", type=int, default=20, help="how many rows to show")

    erase = add_command(
        "erase",
        _erase,
        "erase wearers from a stopped deployment that was launched with --erasable",
    )
    erase.add_argument("folder")
    erase.add_argument("usid", type=int, nargs="+")

    publish = add_command(
        "publish", _publish, "publish raw files to a deployment's topic, once"
    )
    publish.add_argument("feed", choices=["motion", "weather"])
    publish.add_argument("source")
    publish.add_argument("folder")
    publish.add_argument(
        "--batch-bytes",
        type=int,
        help="publish and report in portions of about this size",
    )
    _add_feed_arguments(publish)

    convert = add_command(
        "convert", _convert, "convert motion logs to a new folder of JSON lines"
    )
    convert.add_argument("motion_logs")
    convert.add_argument("target")
    convert.add_argument(
        "--file-cap", type=int, help="take only this many rows of each file"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, logging progress to standard error."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("stridewind").setLevel(logging.INFO)
    args = _parser().parse_args(argv)
    args.action(args)

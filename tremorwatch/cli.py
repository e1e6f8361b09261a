"""The command line. Cluster settings come from ``spark-submit`` or ``spark-defaults.conf``."""

from __future__ import annotations

import argparse
import logging
import signal
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from functools import reduce
from threading import Event

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tremorwatch import plans, schemas, settings
from tremorwatch.jobs.backfill import Backfill
from tremorwatch.jobs.compaction import Compaction
from tremorwatch.jobs.replay import Replay
from tremorwatch.jobs.report import write_report
from tremorwatch.operators.messages import RESULT_KINDS
from tremorwatch.session import build_session
from tremorwatch.settings import ArchiveSelection, Period, StreamNames, WarningRule, utc
from tremorwatch.sources.captures import Captures
from tremorwatch.sources.database import Database
from tremorwatch.sources.feeds import (
    Playback,
    Sink,
    read_kafka_stream,
    with_heartbeat_field,
)
from tremorwatch.sources.json_archive import JsonArchive
from tremorwatch.sources.serving import ServingTable
from tremorwatch.sources.tables import Table
from tremorwatch.streaming.backlog import ReadLimit
from tremorwatch.streaming.detector import Detector
from tremorwatch.streaming.live import LiveSystem
from tremorwatch.streaming.loader import READ_LIMIT, BacklogLoader, Loader
from tremorwatch.streaming.notifier import Notifier
from tremorwatch.streaming.progress import logged_progress
from tremorwatch.streaming.runs import StreamingJob


class _Help(argparse.ArgumentDefaultsHelpFormatter):
    """Shows only the defaults that say something."""

    def _get_help_string(self, action: argparse.Action) -> str | None:
        return super()._get_help_string(action) if action.default else action.help


def _build_settings(args: Namespace) -> None:
    """Build the settings objects of a command, which also validates its options."""
    if "start" in args:
        period = Period(args.start, args.end)
        args.selection = ArchiveSelection(
            args.country, period, args.registry_date, args.device
        )
    if "threshold" in args:
        args.rule = WarningRule(args.threshold, args.frame_rows)
    if "peak_stream" in args:
        args.streams = StreamNames(args.peak_stream, args.warning_stream)


def _database(spark: SparkSession, args: Namespace) -> Database | None:
    return Database(spark, args.database) if args.database else None


def _parse_options(pairs: Sequence[str]) -> dict[str, str]:
    return dict(pair.split("=", 1) for pair in pairs)


def _sink(args: Namespace) -> Sink | None:
    return Sink(args.sink[0], _parse_options(args.sink[1:])) if args.sink else None


def _build_rearm_options(data: Captures, args: Namespace) -> dict[str, object]:
    earlier = data.sent_alerts if args.after_sent_alerts else None
    return {"cool_down_seconds": args.cool_down, "earlier_alerts": earlier}


def _is_live_stream(args: Namespace) -> bool:
    """Whether a job follows messages as they arrive, rather than working off stored ones."""
    return not (args.replayed or args.once)


def _run_stream(job: StreamingJob, schema: StructType, args: Namespace) -> None:
    if args.read_limit and not job.read_limit:
        job.read_limit = ReadLimit(args.read_limit)
    with logged_progress(job.spark):
        _consume_feed(job, schema, args)


def _consume_feed(job: StreamingJob, schema: StructType, args: Namespace) -> None:
    if getattr(args, "replayed", None):
        arrivals = Replay(job.spark, args.replayed).as_arrivals()
        playback = Playback(
            arrivals, "ingest_time", f"{args.out}/playback", final_heartbeat=True
        )
        job.play(playback, since=args.since)
        return
    if args.kafka:
        feed = read_kafka_stream(job.spark, _parse_options(args.kafka))
    else:
        folders = (
            Table(job.spark, path, with_heartbeat_field(schema)) for path in args.feed
        )
        feed = reduce(DataFrame.unionByName, (folder.stream() for folder in folders))
    with job.start(feed, args.since) as running:
        if args.once:
            running.catch_up()
        else:
            running.wait(until=_register_stop_event())


def _register_stop_event() -> Event:
    """An event that Ctrl-C or a termination signal sets, so that the queries stop in order."""
    requested = Event()
    for kind in (signal.SIGINT, signal.SIGTERM):
        signal.signal(kind, lambda *_: requested.set())
    return requested


def replay(spark: SparkSession, args: Namespace) -> None:
    """Publish archived samples as sensor messages. A rerun finishes what is missing."""
    devices = Captures(spark, args.data).devices
    source = JsonArchive(spark, args.archive)
    job = Replay(spark, args.out, args.slice_seconds, _sink(args))
    job.run(source, devices, args.selection, args.slices_per_leg)


def compact(spark: SparkSession, args: Namespace) -> None:
    """Convert the JSON archive into a validated Parquet table without copies."""
    compaction = Compaction(spark, args.out)
    compaction.run(JsonArchive(spark, args.archive))
    compaction.accounts().groupBy().sum().show()


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Compute peaks, warnings and alerts from the archive in one batch."""
    data = Captures(spark, args.data)
    selection = args.selection
    records = JsonArchive(spark, args.archive).read(selection.country, selection.period)
    job = Backfill(spark, args.out, selection, args.rule)
    job.run(records, data.devices, data.subscriber_lists)


def detect(spark: SparkSession, args: Namespace) -> None:
    """Turn sensor messages into streams of peaks and warnings."""
    job = Detector(
        spark,
        args.out,
        args.rule,
        args.streams,
        args.range_seconds,
        sink=_sink(args),
        low_latency=_is_live_stream(args),
    )
    _run_stream(job, schemas.READING_MESSAGES, args)


def load(spark: SparkSession, args: Namespace) -> None:
    """Drain the peak and warning streams into the serving tables."""
    job = Loader(spark, args.out, args.streams, args.reset, _database(spark, args))
    _run_stream(job, schemas.PUBLISHED_RESULTS, args)


def drain(spark: SparkSession, args: Namespace) -> None:
    """Load like 'load', but each stream in bounded reads, with a progress row for each."""
    job = BacklogLoader(
        spark, args.out, args.streams, args.read_limit, _database(spark, args)
    )
    _run_stream(job, schemas.PUBLISHED_RESULTS, args)


def notify(spark: SparkSession, args: Namespace) -> None:
    """Alert every subscriber on each device's first warning, or again after a cool-down."""
    data = Captures(spark, args.data)
    job = Notifier(
        spark, args.out, data, args.country, **_build_rearm_options(data, args)
    )
    _run_stream(job, schemas.PUBLISHED_RESULTS, args)


def live(spark: SparkSession, args: Namespace) -> None:
    """Run detector, loader and notifier together."""
    data = Captures(spark, args.data)
    job = LiveSystem(
        spark,
        args.out,
        data,
        args.rule,
        args.country,
        _database(spark, args),
        streams=args.streams,
        range_seconds=args.range_seconds,
        sink=_sink(args),
        low_latency=_is_live_stream(args),
        **_build_rearm_options(data, args),
    )
    _run_stream(job, schemas.READING_MESSAGES, args)


def report(spark: SparkSession, args: Namespace) -> None:
    """Check a load: row counts, warned devices, warning lists and chart series."""
    database = _database(spark, args)
    peaks, warnings = (
        (
            database.read(kind)
            if database
            else ServingTable(spark, args.tables, kind).read()
        )
        for kind in RESULT_KINDS
    )
    for table in write_report(peaks, warnings, args.out).values():
        print(table.path)
        table.read().show(truncate=False)


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a ready-made query on a folder of captured tables."""
    result = plans.get_queries_by_name()[args.name](spark, args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)


def positive(text: str) -> int:
    if int(text) < 1:
        raise ValueError(text)
    return int(text)


def _add_data(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--data", required=True, help="folder with devices.parquet and the like"
    )


def _add_out(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--out", required=True, help="folder for the job's tables and checkpoints"
    )


def _add_archive(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--archive", required=True, help="root folder of the JSON archive"
    )


def _add_database(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--database", metavar="URL", help="also keep the serving tables over JDBC"
    )


def _add_country_arg(parser: ArgumentParser) -> None:
    parser.add_argument("--country", default=settings.HOME_COUNTRY, help="country code")


def _add_selection(parser: ArgumentParser) -> None:
    _add_country_arg(parser)
    add = parser.add_argument
    add(
        "--start",
        type=utc,
        default=settings.RECORDING_START,
        help="first instant, in UTC",
    )
    add("--end", type=utc, default=settings.RECORDING_END, help="end, excluded, in UTC")
    add(
        "--registry-date",
        type=utc,
        default=settings.LAUNCH_TIME,
        help="use devices active then",
    )
    add("--device", help="use only this one of them")


def _add_rule(parser: ArgumentParser) -> None:
    add = parser.add_argument
    rule = settings.DEFAULT_RULE
    add(
        "--threshold", type=float, default=rule.threshold, help="least level that warns"
    )
    add(
        "--frame-rows",
        type=int,
        default=rule.frame_rows,
        help="peaks that must all reach it",
    )


def _add_stream_names(parser: ArgumentParser) -> None:
    add = parser.add_argument
    names = settings.DEFAULT_STREAMS
    add("--peak-stream", default=names.peaks, help="name of the stream of peaks")
    add(
        "--warning-stream",
        default=names.warnings,
        help="name of the stream of warnings",
    )


def _add_sink(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--sink",
        nargs="+",
        metavar=("FORMAT", "OPTION=VALUE"),
        help="also send the messages there, such as: kafka kafka.bootstrap.servers=HOST:PORT",
    )


def _add_detection(parser: ArgumentParser) -> None:
    for add_options in (
        _add_sensor_feed,
        _add_out,
        _add_rule,
        _add_stream_names,
        _add_sink,
    ):
        add_options(parser)
    parser.add_argument(
        "--range-seconds",
        type=positive,
        default=1,
        help="how long a second's window stays open",
    )


def _add_alerting(parser: ArgumentParser) -> None:
    _add_data(parser)
    _add_country_arg(parser)
    add = parser.add_argument
    add(
        "--cool-down",
        type=positive,
        metavar="SECONDS",
        help="let a device alert again after this",
    )
    add(
        "--after-sent-alerts",
        action="store_true",
        help="go on from DATA/sent_alerts.parquet",
    )


def _add_feed(parser: ArgumentParser, of_sensors: bool = False) -> None:
    parser.epilog = "Stop the job with Ctrl-C; the same command resumes it."
    add = parser.add_mutually_exclusive_group(required=True).add_argument
    add(
        "--feed", nargs="+", metavar="FOLDER", help="follow folders of Parquet messages"
    )
    add(
        "--kafka",
        nargs="+",
        metavar="OPTION=VALUE",
        help="subscribe with these Kafka options",
    )
    if of_sensors:
        add(
            "--replayed",
            metavar="FOLDER",
            help="play back what the replay command wrote there",
        )
    parser.add_argument(
        "--since",
        type=lambda text: datetime.now(UTC) if text == "now" else utc(text),
        help="on a first start, skip what arrived before this instant or before 'now'",
    )
    parser.add_argument(
        "--read-limit", type=positive, help="most messages per micro-batch"
    )
    parser.add_argument("--once", action="store_true", help="stop after catching up")


def _add_sensor_feed(parser: ArgumentParser) -> None:
    _add_feed(parser, of_sensors=True)


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        "tremorwatch", description="Shaking detection and alerts on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        run: Callable[[SparkSession, Namespace], None],
        *option_groups: Callable[[ArgumentParser], None],
    ) -> ArgumentParser:
        options = commands.add_parser(
            run.__name__,
            help=run.__doc__,
            description=run.__doc__,
            formatter_class=_Help,
        )
        options.set_defaults(run=run)
        for add_options in option_groups:
            add_options(options)
        return options

    add = command(
        replay, _add_archive, _add_data, _add_out, _add_selection, _add_sink
    ).add_argument
    add(
        "--slice-seconds",
        type=positive,
        default=settings.SLICE_SECONDS,
        help="length of a slice",
    )
    add(
        "--slices-per-leg",
        type=positive,
        help="commit after this many slices, not by days",
    )
    command(compact, _add_archive, _add_out)
    command(backfill, _add_archive, _add_data, _add_out, _add_selection, _add_rule)
    command(detect, _add_detection)
    command(load, _add_feed, _add_out, _add_stream_names, _add_database).add_argument(
        "--reset", action="store_true", help="empty both tables first"
    )
    draining = command(drain, _add_feed, _add_out, _add_stream_names, _add_database)
    draining.set_defaults(read_limit=READ_LIMIT)
    command(notify, _add_feed, _add_out, _add_alerting)
    command(live, _add_detection, _add_alerting, _add_database)
    stored = command(report, _add_out).add_mutually_exclusive_group(required=True)
    stored.add_argument(
        "--tables", metavar="FOLDER", help="folder that holds the serving tables"
    )
    stored.add_argument(
        "--database", metavar="URL", help="JDBC database that holds them"
    )
    options = command(query, _add_data)
    options.add_argument(
        "name",
        choices=list(plans.get_queries_by_name()),
        metavar="name",
        help="%(choices)s",
    )
    options.add_argument("--output", help="write the result to this new Parquet folder")
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = build_parser()
    args = parser.parse_args(argv)
    try:
        _build_settings(args)
    except ValueError as problem:
        parser.error(str(problem))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    args.run(spark or build_session(), args)

"""Run the library's jobs from the command line."""

import argparse
from collections.abc import Callable, Collection, Sequence
from contextlib import suppress
from functools import partial
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

from tickwin.catalog import QUERIES
from tickwin.operators.analyses import REPORT_SCHEDULE
from tickwin.operators.windows import Windows
from tickwin.plans import backfill
from tickwin.session import build_session
from tickwin.sinks.versioned import VersionedTable
from tickwin.sources.broker import Consumer, read_broker, with_heartbeat
from tickwin.sources.tables import LIVE_TOPIC, read_tick_history, stream_tick_history
from tickwin.streaming import (
    alerts,
    heavy_symbols,
    intake,
    reports,
    takeover,
    tick_time,
    upserts,
)
from tickwin.streaming.job import BATCH_INTERVAL, StreamJob
from tickwin.streaming.loader import load_folder
from tickwin.streaming.publish import print_line
from tickwin.streaming.replay import build_history_log, replay, build_topic_log
from tickwin.workspace import get_shared_root

TOPIC_JOBS = {
    "decode": intake.decode_job,
    "preview": reports.preview_job,
    "moving-average": tick_time.moving_average_job,
    "top-profit": tick_time.top_profit_job,
    "top-volume": tick_time.top_volume_job,
    "dedup": tick_time.dedup_job,
    "latest-quotes": upserts.latest_quotes_job,
}
HISTORY_JOBS = {
    "window-results": upserts.window_upsert_job,
    "silence": alerts.silence_job,
    "price-deviation": alerts.deviation_job,
    "heavy-symbols": heavy_symbols.heavy_symbols_job,
}
REPLAY_JOBS = (
    {"report": partial(reports.report_job, show=print_line)} | TOPIC_JOBS | HISTORY_JOBS
)

# How far broker clocks may lag behind the job's clock when windowing by broker timestamp.
_BROKER_CLOCK_GRACE_SECONDS = 30

_ARGUMENT_HELP = {
    "servers": "broker addresses, comma-separated",
    "topic": "topic to consume",
    "group": "consumer group",
    "data_dir": "folder of the stored tables",
    "input": "folder of JSON-lines files",
    "table": "folder of a table that is replaced or upserted",
    "output": "folder for the job's tables and checkpoints",
}
_BROKER_ARGUMENTS = ("servers", "topic", "group")


def _build_consumer(args: argparse.Namespace) -> Consumer:
    return Consumer(args.group, args.topic)


def _subscribe(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    offsets = args.starting_offsets
    if args.from_commits:
        offsets = takeover.resolve_starting_offsets(
            spark, args.from_commits, _build_consumer(args)
        )
    records_df = read_broker(
        spark,
        args.servers,
        args.topic,
        args.group,
        starting_offsets=offsets,
        min_partitions=args.min_partitions or spark.sparkContext.defaultParallelism,
        max_batch_records=args.max_batch_records,
    )
    return with_heartbeat(records_df)


def _run_job(job: StreamJob, args: argparse.Namespace) -> None:
    if args.once:
        job.catch_up()
    else:
        with suppress(KeyboardInterrupt):
            job.run_until_stopped(args.interval)


def _report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Consume a topic and publish moving averages and the profit and volume leaders."""
    # The default output path is based on the group and topic, so the same arguments resume the job.
    relative_path = (
        f"tickwin-report/{quote(args.group, safe='')}/{quote(args.topic, safe='')}"
    )
    output_dir = args.output or f"{get_shared_root(spark)}/{relative_path}"
    build_job = {
        "fetch": reports.wall_clock_report_job,
        "broker": partial(
            reports.report_job, grace_seconds=_BROKER_CLOCK_GRACE_SECONDS
        ),
    }[args.clock]
    schedule = dict(args.analyses)
    if args.slides_from_start:
        schedule = takeover.anchor_schedule(
            schedule, takeover.get_or_init_start_minute(spark, output_dir)
        )
    job = build_job(
        _subscribe(spark, args),
        output_dir,
        schedule=schedule,
        consumer=_build_consumer(args),
        strict=args.strict,
        show=None if args.quiet else print_line,
    )
    _run_job(job, args)


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the selected streaming job on a topic."""
    _run_job(TOPIC_JOBS[args.job](_subscribe(spark, args), args.output), args)


def _handover(spark: SparkSession, args: argparse.Namespace) -> None:
    """Bootstrap the moving averages from stored history, then update them from a topic."""
    history_df = read_tick_history(spark, args.data_dir)
    _run_job(
        upserts.handover_job(_subscribe(spark, args), args.output, history_df), args
    )


def _watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job on the files that a recorder adds to the tick history."""
    _run_job(
        HISTORY_JOBS[args.job](stream_tick_history(spark, args.data_dir), args.output),
        args,
    )


def _replay(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job over the stored log or history, without a broker."""
    log = (
        build_history_log() if args.job in HISTORY_JOBS else build_topic_log(args.topic)
    )
    build_job = REPLAY_JOBS[args.job]
    replay(
        spark,
        args.data_dir,
        log,
        build_job,
        args.output,
        batch_minutes=args.batch_minutes,
    )


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load new JSON-lines files from a folder into a date-partitioned table."""
    load_folder(spark, args.input, args.output).show(truncate=False)


def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compute the three analyses from a folder of JSON-lines files."""
    backfill.backfill_folder(spark, args.input, args.output).groupBy(
        "analysis"
    ).count().show()


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the tick history without duplicates or superseded revisions."""
    backfill.compact(read_tick_history(spark, args.data_dir), args.output)


def _merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Correct the stored bars and their published windows from a folder of JSON-lines files."""
    history_df = read_tick_history(spark, args.data_dir)
    backfill.merge_folder(history_df, args.input, args.output).show(truncate=False)


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Encode the tick history as keyed records and JSON-lines files."""
    backfill.export_records(read_tick_history(spark, args.data_dir), args.output)


def _superseded(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the superseded folders of a versioned table that are safe to delete."""
    for folder in VersionedTable(args.table).superseded(spark):
        print(folder)


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a built-in query on the stored tables; show the first rows or write the full result."""
    result_df = QUERIES[args.job](spark, args.data_dir)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=False)


def _non_empty_string(text: str) -> str:
    if not text.strip():
        raise argparse.ArgumentTypeError("must not be empty")
    return text


def _positive_int(text: str) -> int:
    if not text.isdecimal() or int(text) == 0:
        raise argparse.ArgumentTypeError("must be a whole number above zero")
    return int(text)


def _parse_analysis(text: str) -> tuple[str, Windows]:
    name, *minutes = text.split(":")
    if name not in REPORT_SCHEDULE or len(minutes) not in (0, 2):
        raise argparse.ArgumentTypeError(f"must be one of {', '.join(REPORT_SCHEDULE)}")
    return name, (
        Windows(*map(_positive_int, minutes)) if minutes else REPORT_SCHEDULE[name]
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tickwin", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, *arguments: str, jobs: Collection[str] = ()
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        if jobs:
            subparser.add_argument(
                "job", choices=jobs, metavar="job", help=", ".join(jobs)
            )
        for argument in arguments:
            subparser.add_argument(
                argument, type=_non_empty_string, help=_ARGUMENT_HELP[argument]
            )
        return subparser

    report_parser = add_command("report", _report, *_BROKER_ARGUMENTS)
    report_parser.add_argument(
        "--output", help="default: a folder under spark.checkpoint.dir"
    )
    report_parser.add_argument("--clock", choices=("fetch", "broker"), default="fetch")
    report_parser.add_argument(
        "--analyses",
        nargs="+",
        type=_parse_analysis,
        default=REPORT_SCHEDULE.items(),
        metavar="NAME[:WINDOW:SLIDE]",
        help=f"any of {', '.join(REPORT_SCHEDULE)}, each with its own minutes",
    )
    report_parser.add_argument(
        "--slides-from-start",
        action="store_true",
        help="count slides from the job's first minute",
    )
    report_parser.add_argument(
        "--strict", action="store_true", help="fail at the first bad record"
    )
    report_parser.add_argument(
        "--quiet", action="store_true", help="store the lines without printing"
    )
    stream_parser = add_command(
        "stream", _stream, *_BROKER_ARGUMENTS, "output", jobs=TOPIC_JOBS
    )
    handover_parser = add_command(
        "handover", _handover, *_BROKER_ARGUMENTS, "data_dir", "output"
    )
    watch_parser = add_command("watch", _watch, "data_dir", "output", jobs=HISTORY_JOBS)
    for subparser in (report_parser, stream_parser, handover_parser):
        offset_options = subparser.add_mutually_exclusive_group()
        offset_options.add_argument(
            "--starting-offsets", default="latest", help="latest, earliest or JSON"
        )
        offset_options.add_argument(
            "--from-commits", metavar="DATA", help="go on where the group stopped"
        )
        subparser.add_argument(
            "--min-partitions", type=_positive_int, help="default: one for each core"
        )
        subparser.add_argument(
            "--max-batch-records", type=_positive_int, help="default: all that waits"
        )
    for subparser in (report_parser, stream_parser, handover_parser, watch_parser):
        subparser.add_argument(
            "--interval", default=BATCH_INTERVAL, help="time between batches"
        )
        subparser.add_argument(
            "--once", action="store_true", help="catch up, then exit"
        )

    replay_parser = add_command(
        "replay", _replay, "data_dir", "output", jobs=REPLAY_JOBS
    )
    replay_parser.add_argument(
        "--topic", default=LIVE_TOPIC, help="topic to take from the stored log"
    )
    replay_parser.add_argument(
        "--batch-minutes", type=_positive_int, default=1, help="arrivals per batch"
    )

    add_command("load", _load, "input", "output")
    add_command("backfill", _backfill, "input", "output")
    add_command("compact", _compact, "data_dir", "output")
    add_command("merge", _merge, "data_dir", "input", "output")
    add_command("export", _export, "data_dir", "output")
    add_command("superseded", _superseded, "table")
    query_parser = add_command("query", _query, "data_dir", jobs=QUERIES)
    query_parser.add_argument("--output", help="new Parquet folder")
    subparsers.add_parser("list", help="Name the ready-made queries.")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested command, starting Spark only after the arguments are validated."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in QUERIES.items():
            print(f"{name}: {query.__doc__.splitlines()[0]}")
    else:
        args.run(build_session(f"tickwin {args.command}"), args)

"""Command-line interface with one subcommand per job, plus one for running predefined queries."""

from __future__ import annotations

import argparse
import inspect
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from meterflow.jobs import backfill, ingest, maintenance, publish, rebuild
from meterflow.jobs.refresh import DailySensorStats
from meterflow.plans import discover_queries
from meterflow.session import build_session
from meterflow.sources import feeds, inputs
from meterflow.sources.catalog import Catalog, build_standard_catalog
from meterflow.sources.series_store import SeriesStore
from meterflow.streaming import (
    carried,
    daily,
    loaders,
    monitors,
    per_reading,
    presence,
    telemetry,
)

STREAMING_VIEWS = {
    "daily-rollup": daily.DailyRollup,
    "water-totals": daily.WaterTotals,
    "leak-balance": daily.LeakBalance,
    "late-routing": per_reading.LateRouting,
    "meter-differences": per_reading.MeterDifferences,
    "drop-resends": per_reading.ResendFilter,
    "sensor-status": monitors.SensorStatus,
    "sliding-load": monitors.SlidingLoad,
    "overheat-alerts": monitors.OverheatAlerts,
    "motion-sessions": presence.MotionSessions,
    "water-without-motion": presence.WaterWithoutMotion,
}
LOADERS = {"captures": loaders.CaptureLoader, "records": loaders.RecordLoader}


def _parse_utc_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _load_catalog(spark: SparkSession, args: Namespace) -> Catalog:
    if args.catalog:
        return Catalog.from_table(
            spark.read.schema(inputs.CATALOG_SCHEMA).parquet(args.catalog)
        )
    return build_standard_catalog()


def _load_readings(spark: SparkSession, args: Namespace) -> DataFrame:
    return spark.read.schema(inputs.READINGS_SCHEMA).parquet(args.readings)


def _run_stream(spark: SparkSession, args: Namespace) -> None:
    """Consume the sensor topics and keep every raw and derived series current."""
    job_cls = telemetry.RawArchive if args.raw_only else telemetry.Telemetry
    job = job_cls(
        spark,
        _load_catalog(spark, args),
        args.store,
        args.checkpoint,
        forgiving=args.forgiving,
        strict=args.strict,
    )
    job.run(args.source, args.every, **dict(args.source_option))


def _run_watch(spark: SparkSession, args: Namespace) -> None:
    """Maintain a streaming view of the typed readings that arrive in a directory."""
    job = STREAMING_VIEWS[args.view](spark, args.output, args.checkpoint)
    job.watch(args.readings, args.every, **dict(args.source_option)).awaitTermination()


def _run_follow(spark: SparkSession, args: Namespace) -> None:
    """Load rotated text captures, or broker records with any key, into a table of readings as they arrive."""
    job = LOADERS[args.feed](spark, args.output, args.checkpoint)
    job.watch(args.source, args.every, **dict(args.source_option)).awaitTermination()


def _run_rebuild(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the whole store from the earliest message."""
    catalog = _load_catalog(spark, args)
    options = dict(args.source_option)
    rebuild.rebuild_store(
        spark,
        args.source,
        catalog,
        args.store,
        args.format,
        args.forgiving,
        args.strict,
        **options,
    )


def _run_publish(spark: SparkSession, args: Namespace) -> None:
    """Encode typed readings as messages and publish them to their topics."""
    publish.publish(
        _load_readings(spark, args),
        args.output,
        args.brokers,
        **dict(args.client_option),
    )


def _run_ingest(spark: SparkSession, args: Namespace) -> None:
    """Decode a message log into a typed table of readings."""
    messages = feeds.read_message_log(
        spark, args.source, file_format=args.format, **dict(args.source_option)
    )
    (ingest.ingest_strictly if args.strict else ingest.ingest)(messages, args.output)


def _run_repair(spark: SparkSession, args: Namespace) -> None:
    """Recover readings from a job's quarantine table into its 'repaired' subdirectory."""
    ingest.repair_quarantine(spark, args.output)


def _run_refresh(spark: SparkSession, args: Namespace) -> None:
    """Incrementally refresh the daily sensor statistics with newly received readings."""
    DailySensorStats(spark, args.output).refresh(
        _load_readings(spark, args), args.until
    )


def _run_import(spark: SparkSession, args: Namespace) -> None:
    """Import the write log of a previous store."""
    maintenance.import_write_log(
        spark.read.schema(inputs.WRITES_SCHEMA).parquet(args.writes),
        SeriesStore(spark, args.store),
    )


def _run_backfill(spark: SparkSession, args: Namespace) -> None:
    """Recompute the store's daily sums and means from historical readings."""
    backfill.backfill(
        _load_readings(spark, args),
        _load_catalog(spark, args),
        SeriesStore(spark, args.store),
    )


def _run_expire(spark: SparkSession, args: Namespace) -> None:
    """Replace old raw points with six-hour summaries, written to the store's 'summaries' directory."""
    maintenance.expire_raw_points(
        SeriesStore(spark, args.store), args.before, f"{args.store}/summaries"
    )


def _run_compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the changed day partitions to one row per point and print the obsolete directories."""
    store = SeriesStore(spark, args.store)
    store.compact()
    print(*store.obsolete_folders(), sep="\n")


def _run_stale_state(spark: SparkSession, args: Namespace) -> None:
    """Print the streaming state directories that are no longer needed."""
    print(*carried.stale_state(spark, args.checkpoint), sep="\n")


def _run_points(spark: SparkSession, args: Namespace) -> None:
    """Read the current points of a store."""
    _save_or_show(
        SeriesStore(spark, args.store).points(
            args.site, args.path, args.start, args.end
        ),
        args,
    )


def _run_query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query; 'query --help' lists them."""
    _save_or_show(discover_queries()[args.name](spark, args.tables), args)


def _save_or_show(result: DataFrame, args: Namespace) -> None:
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(truncate=40)


_KEY_VALUE_ARG_OPTIONS = {
    "nargs": 2,
    "action": "append",
    "default": [],
    "metavar": ("NAME", "VALUE"),
}
_ARGUMENTS = {
    "feed": {"choices": LOADERS},
    "view": {"choices": STREAMING_VIEWS},
    "--source": {
        "required": True,
        "help": "the messages: kafka://host:port, or a path",
    },
    "--readings": {"required": True, "help": "Parquet files of typed readings"},
    "--writes": {"required": True, "help": "Parquet files of a write log"},
    "--tables": {"required": True, "help": "the folder of input tables"},
    "--store": {"required": True, "help": "the folder of the series store"},
    "--output": {"required": True, "help": "the folder for the job's tables"},
    "--checkpoint": {
        "required": True,
        "help": "the folder in which the stream keeps its position and state",
    },
    "--until": {
        "required": True,
        "type": _parse_utc_timestamp,
        "help": "load what was received up to this time (ISO 8601, UTC)",
    },
    "--before": {
        "required": True,
        "type": _parse_utc_timestamp,
        "help": "expire the points before this time (ISO 8601, UTC)",
    },
    "--catalog": {
        "help": "a Parquet table of series; by default the 25 of a standard building"
    },
    "--every": {
        "help": "run a batch at this interval, such as '5 minutes'; by default catch up and stop"
    },
    "--source-option": {
        **_KEY_VALUE_ARG_OPTIONS,
        "help": "an option of Spark's source, such as kafka.group.id",
    },
    "--client-option": {
        **_KEY_VALUE_ARG_OPTIONS,
        "help": "an option of the Kafka producer, such as kafka.security.protocol",
    },
    "--brokers": {"help": "also send the messages to kafka://host:port"},
    "--save": {
        "help": "write the whole result to this new folder instead of showing its first rows"
    },
    "--raw-only": {"action": "store_true", "help": "keep only the raw tier"},
    "--format": {
        "choices": feeds.LOG_FORMATS,
        "default": "parquet",
        "help": "the format of the source's files",
    },
    "--forgiving": {
        "action": "store_true",
        "help": "repair messages with sloppy spacing, times or numbers",
    },
    "--site": {
        "type": int,
        "action": "append",
        "help": "only this site; may be repeated",
    },
    "--path": {
        "action": "append",
        "help": "only this series, such as root.raw.water.W1.value; may be repeated",
    },
    "--start": {
        "type": _parse_utc_timestamp,
        "help": "only points at or after this time (ISO 8601, UTC)",
    },
    "--end": {
        "type": _parse_utc_timestamp,
        "help": "only points before this time (ISO 8601, UTC)",
    },
    "--strict": {
        "action": "store_true",
        "help": "take nothing behind an undecodable message, and fail naming it",
    },
}


def build_parser() -> argparse.ArgumentParser:
    def add_command(
        subparsers, name: str, doc_source: Callable, *arguments: str
    ) -> argparse.ArgumentParser:
        summary = inspect.getdoc(doc_source)
        command = subparsers.add_parser(name, help=summary, description=summary)
        for argument in arguments:
            command.add_argument(argument, **_ARGUMENTS[argument])
        return command

    parser = argparse.ArgumentParser(
        prog="meterflow", description="Building telemetry on Spark."
    )
    job_parsers = parser.add_subparsers(required=True, metavar="COMMAND")
    streaming_args = ("--checkpoint", "--every", "--source-option")
    validation_args = ("--forgiving", "--strict")
    for name, handler, arguments in (
        (
            "stream",
            _run_stream,
            (
                "--source",
                "--store",
                *streaming_args,
                "--catalog",
                "--raw-only",
                *validation_args,
            ),
        ),
        ("watch", _run_watch, ("view", "--readings", "--output", *streaming_args)),
        ("follow", _run_follow, ("feed", "--source", "--output", *streaming_args)),
        (
            "rebuild",
            _run_rebuild,
            (
                "--source",
                "--store",
                "--source-option",
                "--catalog",
                "--format",
                *validation_args,
            ),
        ),
        (
            "publish",
            _run_publish,
            ("--readings", "--output", "--brokers", "--client-option"),
        ),
        (
            "ingest",
            _run_ingest,
            ("--source", "--output", "--source-option", "--format", "--strict"),
        ),
        ("repair", _run_repair, ("--output",)),
        ("refresh", _run_refresh, ("--readings", "--output", "--until")),
        ("import", _run_import, ("--writes", "--store")),
        ("backfill", _run_backfill, ("--readings", "--store", "--catalog")),
        ("expire", _run_expire, ("--store", "--before")),
        ("compact", _run_compact, ("--store",)),
        ("stale-state", _run_stale_state, ("--checkpoint",)),
        (
            "points",
            _run_points,
            ("--store", "--site", "--path", "--start", "--end", "--save"),
        ),
    ):
        add_command(job_parsers, name, handler, *arguments).set_defaults(run=handler)

    query_parsers = add_command(job_parsers, "query", _run_query).add_subparsers(
        dest="name", required=True, metavar="NAME"
    )
    for name, query in discover_queries().items():
        add_command(query_parsers, name, query, "--tables", "--save").set_defaults(
            run=_run_query
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    args.run(build_session(), args)

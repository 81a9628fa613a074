"""Command-line interface: ``python -m logweir SETTINGS COMMAND``. Exits with status 1 if the job fails."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from logweir.mock.logs import grow_log_files
from logweir.models.crawlers import read_verdicts, score_crawlers
from logweir.plans import deliveries
from logweir.plans.compaction import GROWING_TABLES, compact
from logweir.plans.erasure import erase_clients
from logweir.plans.exports import export_per_device
from logweir.plans.file_loads import load_new_files
from logweir.plans.full_run import load_table, row_counts, run_full_load
from logweir.plans.lookups import check_consumption, first_per_device_rows
from logweir.plans.recount import reaggregate_days
from logweir.plans.repair import repair_hours, repair_since
from logweir.plans.retention import archive_expired_days
from logweir.plans.star import load_star
from logweir.plans.validation import read_invalid_lines, validate_lines
from logweir.report_menu import REPORTS, ReportInputs
from logweir.session import build_session
from logweir.settings import Settings, load_settings
from logweir.sources.files import read_csv, read_log_files
from logweir.sources.topic import to_payloads
from logweir.streaming.landing import land_messages, set_aside_untimely
from logweir.streaming.layers import stream_curated_from_files, stream_lake
from logweir.streaming.windows import publish_closed_hours, raise_error_alerts
from logweir.tables import (
    CLEANSED,
    CURATED,
    LANDED_MESSAGES,
    MAIN_TABLES,
    PER_DEVICE,
    SESSIONS,
)

log = logging.getLogger(__name__)

Arguments = argparse.Namespace
Command = Callable[[SparkSession, Settings, Arguments], DataFrame | None]

_TABLES = {table.name: table for table in MAIN_TABLES}
_INCREMENTAL_TABLES = {table.name: table for table in GROWING_TABLES}
_DELIVERY_JOBS = {
    "merge": deliveries.merge_into_curated,
    "upsert": deliveries.upsert_per_device,
    "reload": deliveries.reload_curated_days,
}
_TOPIC_STREAMS = {
    "landing": land_messages,
    "untimely": set_aside_untimely,
    "closed-hours": publish_closed_hours,
    "alerts": raise_error_alerts,
}


def _run_pipeline(
    spark: SparkSession, settings: Settings, args: Arguments
) -> DataFrame:
    """run a full load of the log files into all layers and both aggregate tables"""
    if args.grow:
        _generate_mock_logs(spark, settings, args)
    return run_full_load(spark, settings, resume=not (args.start_over or args.grow))


def _load(spark: SparkSession, settings: Settings, args: Arguments) -> None:
    """rebuild one table from its upstream layer"""
    load_table(settings.open_lake(spark), _TABLES[args.table], settings, args.from_csv)


def _load_files(spark: SparkSession, settings: Settings, _: Arguments) -> None:
    """incrementally load new log files into all five tables"""
    load_new_files(
        settings.open_lake(spark), settings.require("log_folder"), MAIN_TABLES
    )


def _validate(spark: SparkSession, settings: Settings, _: Arguments) -> DataFrame:
    """quarantine invalid log lines and count them by reason"""
    lake = settings.open_lake(spark)
    validate_lines(lake, read_log_files(spark, settings.require("log_folder")))
    return read_invalid_lines(lake).groupBy("reason", "rejected").count()


def _ingest_delivery(spark: SparkSession, settings: Settings, args: Arguments) -> None:
    """ingest a CSV folder of cleansed rows into the stored tables, once per delivery name"""
    job = _DELIVERY_JOBS[args.how]
    delivery_df = read_csv(spark, CLEANSED, args.folder, args.line_breaks)
    if not job(settings.open_lake(spark), delivery_df, args.name):
        log.info("the delivery %s had been applied before", args.name)


def _recompute_aggregates(
    spark: SparkSession, settings: Settings, args: Arguments
) -> None:
    """recompute both aggregate tables from curated data for a date range"""
    reaggregate_days(settings.open_lake(spark), args.first_day, args.last_day)


def _generate_mock_logs(spark: SparkSession, settings: Settings, _: Arguments) -> None:
    """overwrite the log folder with mock traffic generated from a sample"""
    quarantine_folder = f"{settings.lake_root}/unusable_sample_lines"
    grow_log_files(
        spark,
        settings.require("growth"),
        settings.require("log_folder"),
        quarantine_folder,
    )


def _publish(spark: SparkSession, settings: Settings, _: Arguments) -> None:
    """publish the log files to the topic, one message per line"""
    settings.require("topic").publish(
        to_payloads(read_log_files(spark, settings.require("log_folder")))
    )


def _stream(spark: SparkSession, settings: Settings, args: Arguments) -> None:
    """run a streaming job that consumes the topic"""
    if args.job == "layers":
        tables = (*MAIN_TABLES, SESSIONS) if args.sessions else MAIN_TABLES
        query = stream_lake(spark, settings, tables, args.every)
    else:
        messages = settings.require("topic").read_stream(spark)
        query = _TOPIC_STREAMS[args.job](
            messages, settings.open_lake(spark), args.every
        )
    query.awaitTermination()


def _stream_files(spark: SparkSession, settings: Settings, args: Arguments) -> None:
    """stream incoming cleansed CSV files into the curated table and the warehouse"""
    options = {"interval": args.every, "line_breaks": args.line_breaks}
    stream_curated_from_files(
        settings.open_lake(spark), args.folder, **options
    ).awaitTermination()


def _repair(spark: SparkSession, settings: Settings, args: Arguments) -> DataFrame:
    """correct the published UTC hours that missed late, early or lagging messages"""
    lake = settings.open_lake(spark)
    return (
        repair_since(lake, args.since)
        if args.since
        else repair_hours(lake, lake.read(LANDED_MESSAGES))
    )


def _compact(spark: SparkSession, settings: Settings, args: Arguments) -> None:
    """compact the small files left in a table by incremental loads"""
    compact(
        settings.open_lake(spark),
        _INCREMENTAL_TABLES[args.table],
        settings.target_file_bytes,
    )


def _erase(spark: SparkSession, settings: Settings, args: Arguments) -> None:
    """delete the listed clients from the tables, their copies and the archive"""
    client_ips = spark.read.text(args.addresses).toDF("client_ip")
    erase_clients(settings.open_lake(spark), client_ips)
    if settings.retention:
        erase_clients(settings.open_archive(spark), client_ips)


def _expire(spark: SparkSession, settings: Settings, _: Arguments) -> None:
    """archive layer data older than the retention period"""
    cutoff = settings.require("retention").first_kept_day()
    archive_expired_days(
        settings.open_lake(spark), settings.open_archive(spark), cutoff
    )


def _load_star_schema(spark: SparkSession, settings: Settings, args: Arguments) -> None:
    """load a date range of curated data into the warehouse's fact and dimension tables, once per range"""
    lake = settings.open_lake(spark)
    date_range = (args.first_day, args.last_day)
    if not load_star(
        lake,
        ReportInputs(settings, lake, *date_range).table(CURATED),
        "_".join(map(str, date_range)),
    ):
        log.info("these days had been loaded before")


def _count_rows(spark: SparkSession, settings: Settings, _: Arguments) -> DataFrame:
    """count the rows in each of the five tables"""
    return row_counts(settings.open_lake(spark))


def _check(spark: SparkSession, settings: Settings, _: Arguments) -> DataFrame:
    """show the first per-device rows and write those clients' requests to the warehouse"""
    lake = settings.open_lake(spark)
    first_per_device_rows(lake).show()
    return check_consumption(lake)


def _export(spark: SparkSession, settings: Settings, args: Arguments) -> None:
    """export the per-device table as a single CSV file sorted by time"""
    export_per_device(settings.open_lake(spark).read(PER_DEVICE), args.folder)


def _report(spark: SparkSession, settings: Settings, args: Arguments) -> DataFrame:
    """run a report, a quality check or a model"""
    return REPORTS[args.name](
        ReportInputs(settings, settings.open_lake(spark), args.first_day, args.last_day)
    )


def _score_crawlers(
    spark: SparkSession, settings: Settings, args: Arguments
) -> DataFrame:
    """train a crawler classifier on operator verdicts and score every client"""
    curated = settings.open_lake(spark).read(CURATED)
    return score_crawlers(curated, read_verdicts(spark, args.verdicts), args.test_from)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="logweir", description="A lake for web access logs."
    )
    parser.add_argument("settings", help="a TOML file like settings.example.toml")
    parser.set_defaults(output=None)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, command: Command, supports_output: bool = False
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        if supports_output:
            subparser.add_argument(
                "--output",
                help="overwrite this Parquet folder instead of showing the first rows",
            )
        return subparser

    every_help = 'keep running, with a batch every so often, as in "5 minutes"; without it, take what has arrived and end'
    line_breaks_help = "values may hold line breaks; each file is then read by one task"
    run_parser = add_command("run", _run_pipeline)
    run_parser.add_argument(
        "--start-over", action="store_true", help="don't resume a run that stopped"
    )
    run_parser.add_argument(
        "--grow",
        action="store_true",
        help="first overwrite the log folder with mock traffic",
    )
    load_parser = add_command("load", _load)
    load_parser.add_argument("table", choices=_TABLES)
    load_parser.add_argument(
        "--from-csv",
        action="store_true",
        help="read the earlier layer's CSV folder, not its table",
    )
    add_command("load-files", _load_files)
    add_command("validate", _validate)
    deliver_parser = add_command("deliver", _ingest_delivery)
    deliver_parser.add_argument("how", choices=_DELIVERY_JOBS)
    deliver_parser.add_argument("name")
    deliver_parser.add_argument("folder")
    deliver_parser.add_argument(
        "--line-breaks", action="store_true", help=line_breaks_help
    )
    for range_parser in (
        add_command("recount", _recompute_aggregates),
        add_command("load-star", _load_star_schema),
    ):
        range_parser.add_argument("first_day", type=date.fromisoformat)
        range_parser.add_argument("last_day", type=date.fromisoformat)
    add_command("grow", _generate_mock_logs)
    add_command("publish", _publish)
    stream_parser = add_command("stream", _stream)
    stream_parser.add_argument("job", choices=["layers", *_TOPIC_STREAMS])
    stream_parser.add_argument(
        "--sessions",
        action="store_true",
        help="with layers: keep the clients' sessions too",
    )
    stream_parser.add_argument("--every", help=every_help)
    stream_files_parser = add_command("stream-files", _stream_files)
    stream_files_parser.add_argument("folder")
    stream_files_parser.add_argument("--every", help=every_help)
    stream_files_parser.add_argument(
        "--line-breaks", action="store_true", help=line_breaks_help
    )
    since_help = "repair only for the messages that were sent from this day on"
    add_command("repair", _repair).add_argument(
        "--since", type=date.fromisoformat, help=since_help
    )
    add_command("compact", _compact).add_argument("table", choices=_INCREMENTAL_TABLES)
    add_command("erase", _erase).add_argument(
        "addresses", help="a text file with one client address per line"
    )
    add_command("expire", _expire)
    add_command("counts", _count_rows)
    add_command("check", _check)
    add_command("export", _export).add_argument("folder")
    report_parser = add_command("report", _report, supports_output=True)
    report_parser.add_argument(
        "name", choices=REPORTS, metavar="NAME", help=", ".join(REPORTS)
    )
    report_parser.add_argument("--first-day", type=date.fromisoformat)
    report_parser.add_argument("--last-day", type=date.fromisoformat)
    crawlers_parser = add_command(
        "score-crawlers", _score_crawlers, supports_output=True
    )
    crawlers_parser.add_argument(
        "verdicts", help="Parquet with client_ip, is_crawler and reviewed_on"
    )
    crawlers_parser.add_argument(
        "--test-from",
        type=date.fromisoformat,
        default=date.max,
        help="hold later verdicts out",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("logweir").setLevel(logging.INFO)
    try:
        settings = load_settings(args.settings)
        result = args.command(build_session(settings.spark), settings, args)
        if args.output:
            result.write.mode("overwrite").parquet(args.output)
        elif result is not None:
            result.show(truncate=80)
    except Exception:
        log.exception("the job failed")
        return 1
    return 0

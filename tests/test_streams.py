"""Streaming tests for late, duplicate and out-of-order messages and for restarts. All log lines are synthetic."""

from collections.abc import Callable
from pathlib import Path

import pytest

from logweir.functions.times import DAY, HOUR
from logweir.operators.messages import aggregate_utc_hours
from logweir.plans.file_loads import load_new_files
from logweir.plans.full_run import run_full_load
from logweir.plans.repair import deduplicate_timed_requests, repair_hours, repair_since
from logweir.sources.files import write_csv
from logweir.sources.lake import Lake
from logweir.sources.snapshot import read_table
from logweir.sources.warehouse import FolderWarehouse
from logweir.streaming.landing import land_messages, set_aside_untimely
from logweir.streaming.layers import stream_curated_from_files, feed_tables
from logweir.streaming.windows import publish_closed_hours, raise_error_alerts
from logweir.tables import (
    ACROSS_DEVICE,
    CLEANSED,
    CURATED,
    ERROR_ALERTS,
    LANDED_MESSAGES,
    LAYERS,
    MAIN_TABLES,
    PER_DEVICE,
    RAW,
    RAW_REJECTS,
    SESSIONS,
    UTC_HOURS,
)
from tests.compare import (
    assert_csv_matches_lake,
    assert_warehouse_matches_lake,
    to_multiset,
    content,
)
from tests.made_up import LOG_FILES, at, detail, make_df, log_line, message, write_log
from tests.outages import stopped_after


@pytest.fixture
def run(spark, settings, lake) -> Callable:
    def deliver_and_run(job: Callable, messages: list[tuple], *args) -> None:
        if messages:
            settings.topic.deliver(make_df(spark, "topic_messages", messages))
        job(settings.topic.read_stream(spark), lake, *args).awaitTermination()

    return deliver_and_run


def make_on_time_message(offset: int, second: int, **line_fields: object) -> tuple:
    """Build a message whose send time equals its event time."""
    return message(offset, log_line(second=second, **line_fields), sent=second)


def test_streamed_layers_match_full_load_after_restart(run, lake, loaded_lake):
    lines = [line for lines in LOG_FILES.values() for line in lines]
    messages = [
        message(offset, line, sent=offset * DAY) for offset, line in enumerate(lines)
    ]
    run(feed_tables, messages[7:], MAIN_TABLES)
    with stopped_after(Lake, "append", CURATED):
        run(feed_tables, messages[:9] + messages[:2], MAIN_TABLES)
    run(feed_tables, [], MAIN_TABLES)
    for table in (*MAIN_TABLES, RAW_REJECTS):
        assert content(lake, table) == content(loaded_lake, table)
    assert_warehouse_matches_lake(lake, CURATED, PER_DEVICE, ACROSS_DEVICE)


def test_lake_supports_full_then_incremental_then_streaming_loads(
    spark, settings, run, lake, loaded_lake
):
    first, second, third = LOG_FILES.items()
    write_log(settings.log_folder, *first)
    run_full_load(spark, settings)
    backfilled = [to_multiset(lake.read(table)) for table in LAYERS]
    write_log(settings.log_folder, *second)
    assert load_new_files(lake, settings.log_folder, MAIN_TABLES) == 1
    with stopped_after(FolderWarehouse, "write", RAW):
        run(
            feed_tables,
            [message(offset, line, sent=DAY) for offset, line in enumerate(third[1])],
            MAIN_TABLES,
        )
    run(feed_tables, [], MAIN_TABLES)
    for table in (*MAIN_TABLES, RAW_REJECTS):
        assert content(lake, table) == content(loaded_lake, table)
    assert all(
        before < to_multiset(lake.read(table))
        for before, table in zip(backfilled, LAYERS)
    )
    assert_warehouse_matches_lake(lake, *MAIN_TABLES)
    assert_csv_matches_lake(lake, *LAYERS)


def test_extreme_offsets_and_partitions_get_distinct_ids_after_restart(run, lake):
    positions = [(5, 0), (5 + 2**48, 0), (5, 2**16), (2**63 - 1, 2**40)]
    messages = [
        message(offset, log_line(second=n), 0, partition)
        for n, (offset, partition) in enumerate(positions)
    ]
    with stopped_after(Lake, "append", RAW):
        run(feed_tables, messages, [RAW, CLEANSED])
    run(feed_tables, [], [RAW, CLEANSED])
    assert content(lake, RAW).total() == content(lake, CLEANSED).total() == 4


def test_late_row_reads_and_rewrites_only_affected_partitions(run, lake):
    def list_partition_files() -> set[Path]:
        return set(Path(lake.root).glob("*/*/slot=*/*.parquet"))

    tables = (*MAIN_TABLES, SESSIONS)
    affected_partition = (
        f"slot={(at(3 * HOUR) - at(0).replace(year=1970)).total_seconds():.0f}"
    )
    run(
        feed_tables,
        [make_on_time_message(hour, hour * HOUR) for hour in range(0, 12, 3)],
        tables,
    )
    files_before = list_partition_files()
    unaffected_files = {
        file: file.read_bytes()
        for file in files_before
        if file.parent.name != affected_partition
    }
    assert len(unaffected_files) == 3 * 5
    # Temporarily corrupt the other hourly partitions so that any read of them fails.
    for file in unaffected_files:
        file.write_bytes(b"x" * len(unaffected_files[file]))
    run(feed_tables, [message(99, log_line(second=3 * HOUR + 1), sent=DAY)], tables)
    assert {file.parent.name for file in files_before - list_partition_files()} == {
        affected_partition
    }
    for file, data in unaffected_files.items():
        file.write_bytes(data)
    assert content(lake, PER_DEVICE)[("01/01/2024 03", "10.0.0.1", 2, 0, 0)] == 1
    assert content(lake, SESSIONS).total() == 4
    assert_warehouse_matches_lake(lake, PER_DEVICE, ACROSS_DEVICE)


def test_late_request_merges_sessions_across_midnight(run, lake):
    run(
        feed_tables,
        [make_on_time_message(0, -1800), make_on_time_message(1, 1800)],
        [SESSIONS],
    )
    assert content(lake, SESSIONS).total() == 2
    with stopped_after(Lake, "replace_partitions", SESSIONS):
        run(feed_tables, [message(2, log_line(second=0), sent=9 * DAY)], [SESSIONS])
    run(feed_tables, [], [SESSIONS])
    assert content(lake, SESSIONS) == {("10.0.0.1", at(-1800), at(1800), 3): 1}


def test_messages_land_exactly_once_in_their_sent_hour(run, lake):
    first = message(0, "junk", sent=0)
    second = message(0, "", sent=HOUR, partition=1)
    with stopped_after(Lake, "append", LANDED_MESSAGES):
        run(land_messages, [first, first, message(1, None, sent=0)])
    run(land_messages, [first, second])
    landed = to_multiset(lake.read(LANDED_MESSAGES).select("sent_hour", "payload"))
    assert landed == {("2024-01-01-00", "junk\n"): 1, ("2024-01-01-01", "\n"): 1}


@pytest.mark.parametrize(
    ("owner", "method"), [(Lake, "append"), (FolderWarehouse, "write")]
)
def test_cleansed_files_load_into_lake_and_warehouse_exactly_once(
    spark, lake, owner, method
):
    rows = [
        detail(2**40 + n, second=None if n == 0 else n % 2 * DAY, status="200")
        for n in range(8)
    ]
    folder = lake.csv_folder(CLEANSED)
    write_csv(
        make_df(spark, CLEANSED.name, rows).repartitionByRange(2, "row_id"),
        CLEANSED,
        folder,
    )
    with stopped_after(owner, method, CURATED):
        stream_curated_from_files(lake, folder, files_per_batch=1).awaitTermination()
    stream_curated_from_files(lake, folder, files_per_batch=1).awaitTermination()
    assert to_multiset(lake.read(CURATED).select("row_id", "status_code")) == {
        (row[0], 200): 1 for row in rows
    }
    assert_warehouse_matches_lake(lake, CURATED)


def test_hourly_window_is_published_on_close_and_repaired_later(spark, run, lake):
    first_batch = [make_on_time_message(0, 0), make_on_time_message(1, 2 * HOUR - 1)]
    run(publish_closed_hours, first_batch)
    assert not content(lake, UTC_HOURS)
    delayed = message(2, log_line("10.0.0.2", HOUR - 1, "POST /"), sent=2 * HOUR - 1)
    too_late = message(3, log_line("10.0.0.3", 1, "HEAD /"), sent=2 * HOUR)
    second_batch = [delayed, delayed, too_late, make_on_time_message(4, 2 * HOUR)]
    with stopped_after(Lake, "append", UTC_HOURS):
        run(publish_closed_hours, second_batch)
    run(publish_closed_hours, [])
    assert content(lake, UTC_HOURS) == {(at(0), 2, 1, 1, 0): 1}
    for _ in range(2):
        assert to_multiset(
            repair_hours(
                lake, make_df(spark, "topic_messages", first_batch + second_batch)
            )
        ) == {(at(0), 1, 3, 1, 1, 1): 1}
        assert content(lake, UTC_HOURS) == {(at(0), 3, 1, 1, 1): 1}


def test_hourly_window_repaired_while_open_is_complete_on_close(spark, run, lake):
    first_batch = [
        make_on_time_message(0, 0),
        message(1, log_line("10.0.0.2", 1), sent=HOUR + 2),
    ]
    run(publish_closed_hours, first_batch)
    repair_hours(lake, make_df(spark, "topic_messages", first_batch))
    delayed = [
        message(n, log_line(f"10.0.1.{n}", HOUR - n), sent=HOUR + 9)
        for n in range(2, 7)
    ]
    run(publish_closed_hours, [*delayed, make_on_time_message(7, 2 * HOUR)])
    assert content(lake, UTC_HOURS) == {(at(0), 7, 7, 0, 0): 1}


def test_four_hour_partition_lag_causes_no_data_loss(run, lake):
    run(
        publish_closed_hours,
        [make_on_time_message(0, 0), make_on_time_message(1, 4 * HOUR)],
    )
    run(raise_error_alerts, [])
    lagging = [
        message(n, log_line(f"10.0.1.{n}", n, status=503), sent=n, partition=1)
        for n in range(5)
    ]
    run(
        publish_closed_hours,
        [*lagging, message(5, log_line(second=HOUR), sent=HOUR, partition=1)],
    )
    for job in (raise_error_alerts, land_messages):
        run(job, [])
    assert repair_since(lake, at(0).date()).count() == 2
    assert content(lake, UTC_HOURS) == {
        (at(0), 6, 6, 0, 0): 1,
        (at(HOUR), 1, 1, 0, 0): 1,
    }
    assert to_multiset(lake.read(ERROR_ALERTS).select("requests", "errors")) == {
        (6, 5): 3
    }


def test_repaired_hourly_counts_match_full_recomputation(spark, lake, shop_snapshot):
    messages = read_table(spark, shop_snapshot, "topic_messages")
    requests = deduplicate_timed_requests(messages)
    lake.overwrite(UTC_HOURS, aggregate_utc_hours(requests.filter("on_time")))
    corrected = repair_hours(lake, messages).collect()
    assert (
        sum(row.missed_requests for row in corrected)
        == requests.filter("NOT on_time").count()
    )
    assert content(lake, UTC_HOURS) == to_multiset(aggregate_utc_hours(requests))


def test_alert_is_retracted_when_window_error_rate_drops_below_threshold(run, lake):
    errors = [make_on_time_message(offset, 0, status=503) for offset in range(3)]
    with stopped_after(Lake, "overwrite", ERROR_ALERTS):
        run(raise_error_alerts, errors)
    assert content(lake, ERROR_ALERTS).total() == 3
    run(
        raise_error_alerts,
        errors[:1]
        + [make_on_time_message(offset, 300) for offset in range(3, 30)]
        + [make_on_time_message(30, 600)],
    )
    assert content(lake, ERROR_ALERTS) == {
        (at(-600), at(300), 3, 3, 1.0): 1,
        (at(-300), at(600), 30, 3, 0.1): 1,
    }


def test_repair_since_recomputes_only_hours_with_late_data_since_date(run, lake):
    on_time = [
        make_on_time_message(0, 0),
        make_on_time_message(1, HOUR),
        message(2, log_line("10.0.0.2", 2 * HOUR - 1), sent=3 * HOUR - 1),
    ]
    late_before_cutoff = [
        message(3, log_line("10.0.0.3", 1), sent=2 * HOUR),
        message(4, log_line("10.0.0.4", HOUR), DAY),
    ]
    late_since_cutoff = [message(5, log_line("10.0.0.5", HOUR, "POST /"), sent=3 * DAY)]
    run(land_messages, on_time + late_before_cutoff + late_since_cutoff)
    run(set_aside_untimely, [])
    assert to_multiset(repair_since(lake, at(3 * DAY).date())) == {
        (at(HOUR), 2, 4, 3, 1, 0): 1
    }
    assert content(lake, UTC_HOURS) == {(at(HOUR), 4, 3, 1, 0): 1}


def test_extreme_event_dates_do_not_fail_stream(run, lake):
    days = {
        "01/Jan/0024": "01/01/0024",
        "10/Oct/1582": "10/10/1582",
        "31/Dec/9999": "12/31/9999",
    }
    lines = [
        log_line(second=second).replace("01/Jan/2024", day)
        for second in (0, 0, 1)
        for day in days
    ]
    messages = [message(offset, line, sent=0) for offset, line in enumerate(lines)]
    for batch in (messages[:3], messages[3:]):
        run(feed_tables, batch, [ACROSS_DEVICE, SESSIONS])
    assert content(lake, ACROSS_DEVICE) == {
        (f"{day} 00", 1, 2, 0, 0): 1 for day in days.values()
    }
    assert to_multiset(lake.read(SESSIONS).select("requests")) == {(2,): 3}

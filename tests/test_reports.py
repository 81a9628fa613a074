"""Tests for reports against hand-computed results, many at partition boundaries. All rows are synthetic."""

from datetime import date

from logweir.functions.times import DAY, HOUR
from logweir.operators.parsing import parse_lines
from logweir.quality import arrivals
from logweir.reports import clients, journeys, statuses, traffic
from tests.compare import to_multiset
from tests.made_up import at, detail, make_df, make_lines_df, log_line, message


def curated(spark, *rows: dict):
    return make_df(
        spark,
        "curated_log_details",
        [detail(row_id, **row) for row_id, row in enumerate(rows)],
    )


def test_gap_of_exactly_thirty_minutes_does_not_split_session(spark):
    requests = curated(
        spark,
        *({"second": second, "request": f"/{second}"} for second in (-1, 1799, 3600)),
    )
    assert to_multiset(journeys.cut_sessions(requests).drop("client_ip")) == {
        (at(-1), at(1799), 2, "/-1", "/1799"): 1,
        (at(3600), at(3600), 1, "/3600", "/3600"): 1,
    }


def test_peak_rate_window_can_span_midnight(spark):
    requests = curated(
        spark, *({"second": second} for second in [-60, *[-59] * 20, *[0] * 11])
    )
    assert to_multiset(clients.find_peak_rates(requests).drop("client_ip")) == {
        (32, 31, at(0), 11): 1
    }


def test_recovery_can_span_midnight_but_excludes_same_second(spark):
    errors = [{"second": second, "status": 503} for second in (-2, -1, HOUR - 1)]
    result = statuses.find_recoveries(
        curated(spark, *errors, {"second": HOUR - 1}, {"second": HOUR - 1})
    )
    assert to_multiset(result.drop("client_ip", "request")) == {
        (0, None, None): 1,
        (1, 3, HOUR): 1,
        (2, None, None): 1,
    }


def test_offset_gaps_are_detected_within_and_between_blocks(spark):
    offsets = [0, 2, 2, 2**16 - 1, 2**16, 2**36 + 1]
    result = arrivals.audit_offsets(
        make_df(
            spark, "topic_messages", [message(offset, "a", 0) for offset in offsets]
        )
    )
    assert to_multiset(result) == {
        (0, 6, 5, 0, 2**36 + 1, 2**36 - 3, 3, 2**36 - 2**16, 4): 1
    }


def test_first_forwarded_address_identifies_device(spark):
    fields = ["10.9.0.2", "10.9.0.2, 10.8.0.1", " 10.9.0.1", "-", "", ","]
    lines = [
        log_line(second=n).removesuffix('"-"') + f'"{field}"'
        for n, field in enumerate(fields)
    ]
    result = clients.summarize_proxy_traffic(
        make_lines_df(spark, [*lines, *lines, lines[0].replace("Jan", "Foo"), None])
    )
    assert to_multiset(result) == {
        (date(2024, 1, 1), "10.0.0.1", 3, 2, "10.9.0.2", 2): 1
    }


def test_funnel_requires_ordered_successful_steps_on_same_day(spark):
    visits = {
        "buys": [(0, "/item/1", 200), (1, "/basket?x", 302), (2, "/checkout", 200)],
        "same second": [
            (0, "/item/1", 200),
            (0, "/basket", 200),
            (2, "/checkout", 200),
        ],
        "fails": [
            (0, "/item/1", 200),
            (1, "/basket", 200),
            (2, "/checkout", 500),
            (DAY, "/checkout", 200),
        ],
        "no item": [(0, "/item/1", 404), (1, "/basket", 200)],
    }
    rows = (
        {"client": client, "second": s, "request": r, "status": code}
        for client in visits
        for s, r, code in visits[client]
    )
    result = journeys.count_funnel(curated(spark, *rows))
    assert to_multiset(result) == {
        (date(2024, 1, 1), 4, 3, 2, 1): 1,
        (date(2024, 1, 2), 1, 0, 0, 0): 1,
    }


def test_error_episode_spans_midnight_and_ends_at_healthy_window(spark):
    errors = [
        {"second": s, "client": client, "status": 503}
        for s, client in ((-1, "a"), (0, "b"), (300, "c"), (600, None))
    ]
    result = statuses.find_error_episodes(
        curated(spark, *errors, *[{"second": 299}] * 9, *[{"second": 300}] * 10)
    )
    assert to_multiset(result) == {
        (at(-300), at(300), 11, 2, 2): 1,
        (at(600), at(900), 1, 1, 0): 1,
    }


def test_hourly_anomaly_detection_requires_three_day_baseline(spark):
    rows = (
        {"second": day * DAY}
        for day, count in enumerate((1, 2, 4, 7))
        for _ in range(count)
    )
    result = traffic.flag_unusual_hours(
        curated(spark, *rows, {"second": 4 * DAY + HOUR})
    ).collect()
    midnight_rows = [row[1:] for row in sorted(result) if row.day_hour.endswith(" 00")]
    assert len(result) == 5 * 24
    assert midnight_rows == [
        (1, None, None),
        (2, None, None),
        (4, None, None),
        (7, 2.0, "spike"),
        (0, 3.0, "drop"),
    ]


def test_cohort_retention_spans_year_boundary(spark):
    activity = [
        ("12/31/2023 23", "a"),
        ("12/31/2023 01", "b"),
        ("01/02/2024 00", "a"),
        ("01/02/2024 05", "a"),
    ]
    activity += [("01/02/2024 00", "c"), ("01/02/2024 00", None), ("bad", "b")]
    counts = [(row_id, *row, 0, 0, 0) for row_id, row in enumerate(activity)]
    result = clients.follow_cohorts(make_df(spark, "device_hour_history", counts))
    dec_31 = date(2023, 12, 31)
    jan_2 = date(2024, 1, 2)
    assert to_multiset(result) == {
        (dec_31, 0, 2, 2, 1.0): 1,
        (dec_31, 2, 1, 2, 0.5): 1,
        (jan_2, 0, 1, 1, 1.0): 1,
    }


def test_file_is_audited_against_its_most_common_date(spark):
    lines = [
        *(log_line(second=second) for second in (0, 1, 5 * HOUR, -1)),
        "junk",
        None,
    ]
    (row,) = arrivals.audit_files(make_lines_df(spark, lines)).collect()
    assert (row.lines, row.untimed_lines, row.stray_lines, row.silent_hours) == (
        6,
        2,
        1,
        22,
    )
    assert row.main_date == date(2024, 1, 1)


def test_lag_is_counted_for_each_threshold_it_exceeds(spark):
    messages = [
        message(n, log_line(second=1), sent=1 + delay)
        for n, delay in enumerate((-1, 60, 60.001, HOUR + 1))
    ]
    result = arrivals.measure_lag(
        make_df(
            spark, "topic_messages", [*messages, messages[-1], message(9, "junk", 0)]
        )
    )
    assert to_multiset(result) == {(date(2024, 1, 1), 4, 1, 2, 1, 1, 0, 3_601_000): 1}


def test_line_truncated_after_bracket_has_empty_rather_than_null_log_time(spark):
    (row,) = parse_lines(make_lines_df(spark, ["10.0.0.1 - - ["])).collect()
    assert (row.log_time, row.zone_offset, row.event_ts) == ("", None, None)

"""Tests for mock traffic generation: line shifting, log growth and duplicate injection. All log lines are synthetic."""

from collections import Counter
from datetime import datetime, timedelta

import pytest

from logweir.mock import growth, logs
from logweir.mock.growth import grow_log, replace_with_duplicates
from logweir.mock.logs import grow_log_files, grow_log_to_target, inject_duplicates
from logweir.mock.shifting import shift_lines, shift_log_lines
from logweir.plans.full_run import run_full_load
from logweir.settings import MockTrafficSettings
from logweir.sources.files import read_log_files
from logweir.sources.snapshot import read_table
from tests.compare import to_multiset
from tests.made_up import make_lines_df, log_line, log_time, write_log
from tests.test_functions import reference_split_line, reference_increment_ip

MALFORMED_LINES = [
    None,
    "",
    "junk",
    log_line("::1"),
    log_line("01.2.3.4"),
    log_line().replace("Jan", "Foo"),
    log_line()[:41],
]


def reference_shift_line(line: str, steps: int, method: str) -> str:
    fields = reference_split_line(line)
    client = fields[0]
    time = fields[3].strip("[]")
    old_method = fields[5].split(" ")[0]
    shifted_time = log_time(
        datetime.strptime(time, "%d/%b/%Y:%H:%M:%S") + timedelta(hours=steps)
    )
    head, tail = line.replace(client, reference_increment_ip(client, steps), 1).split(
        time, 1
    )
    zone, request = tail[1:].split(" ", 1)
    quote = '"' if request.startswith('"') else ""
    rest = request.removeprefix(quote).removeprefix(old_method.replace('"', '\\"'))
    return f"{head}{shifted_time} {zone} {quote}{method}{rest}"


def extract_method(line: str) -> str:
    return reference_split_line(line)[5].split(" ")[0]


def test_shifting_changes_only_address_time_and_method(spark):
    valid_lines = [
        log_line("1.2.3.255", second=-1),
        log_line("255.255.255.255", request="get /é?a=10.0.0.1"),
        log_line().replace("Jan", "JAN").replace(" - - ", ' - "a b" '),
        log_line().replace('"GET / HTTP/1.1"', '"-"'),
        log_line().replace('"GET / HTTP/1.1"', "bare"),
        log_line().replace("GET", 'G\\"T'),
        log_line()[:45],
    ]
    shifted_rows = shift_lines(
        make_lines_df(spark, valid_lines + MALFORMED_LINES), [1, 24, 300]
    ).collect()
    assert sorted((row.line_id, row.shifts) for row in shifted_rows) == [
        (n, s) for n in range(7) for s in (1, 24, 300)
    ]
    for row in shifted_rows:
        assert row.line == reference_shift_line(
            valid_lines[row.line_id], row.shifts, row.method
        )
        assert (
            row.line.startswith(f"{row.client_ip} ") and f"[{row.log_time} " in row.line
        )


def test_methods_are_sampled_uniformly(spark):
    method_counts = Counter(
        row.method
        for row in shift_lines(make_lines_df(spark, [log_line()] * 3000), [1]).collect()
    )
    assert (
        set(method_counts) == {"GET", "POST", "HEAD"}
        and min(method_counts.values()) > 900
    )


def test_shop_log_grows_to_twice_its_distinct_valid_lines(spark, shop_snapshot):
    lines_df = read_table(spark, shop_snapshot, "access_lines")
    lines_by_id = dict(lines_df.select("line_id", "line").collect())
    shifted_rows = shift_log_lines(spark, shop_snapshot).collect()
    valid_lines = {lines_by_id[row.line_id] for row in shifted_rows}
    assert Counter(row.shifts for row in shifted_rows) == dict.fromkeys(
        (1, 24, 300), len(shifted_rows) // 3
    )
    assert all(
        row.line
        == reference_shift_line(lines_by_id[row.line_id], row.shifts, row.method)
        for row in shifted_rows[::50]
    )
    generated_rows = grow_log_to_target(spark, shop_snapshot).collect()
    total = 2 * len(valid_lines)
    line_counts = Counter(row.line for row in generated_rows)
    assert (len(generated_rows), len(line_counts), max(line_counts.values())) == (
        total,
        total - total // 10,
        2,
    )
    assert 0.40 <= sum(row.shifts == 0 for row in generated_rows) / total <= 0.55
    for row in generated_rows:
        source_line = lines_by_id[row.origin_line_id]
        assert row.line == (
            reference_shift_line(source_line, row.shifts, extract_method(row.line))
            if row.shifts
            else source_line
        )


def test_growth_is_exact_and_deterministic_when_shifted_lines_collide(spark):
    colliding_lines = [log_line(f"10.0.0.{n}", second=3600 * n) for n in range(40)]
    lines_df = make_lines_df(spark, colliding_lines * 2 + MALFORMED_LINES)
    generated_rows = to_multiset(grow_log(lines_df, target=333, percentage=25))
    line_counts = Counter(line for line, *_ in generated_rows.elements())
    assert Counter(line_counts.values()) == {1: 333 - 2 * 83, 2: 83}
    assert (
        to_multiset(grow_log(lines_df.repartition(5), target=333, percentage=25))
        == generated_rows
    )


def test_large_growth_is_independent_of_block_size_and_bin_count(spark, monkeypatch):
    lines_df = make_lines_df(spark, [log_line(second=n) for n in range(12)])
    generated_rows = to_multiset(grow_log(lines_df, target=20_000))
    assert (
        generated_rows.total() == 20_000
        and len({line for line, *_ in generated_rows}) == 18_000
    )
    monkeypatch.setattr(growth, "_GENERATIONS_PER_BLOCK", 100_000)
    monkeypatch.setattr(growth, "_HISTOGRAM_BINS", 7)
    assert to_multiset(grow_log(lines_df, target=20_000)) == generated_rows


def test_grow_log_returns_no_rows_when_sample_is_too_small(spark):
    assert grow_log(
        make_lines_df(spark, [log_line(second=n) for n in range(10)] + MALFORMED_LINES)
    ).isEmpty()


def test_full_load_deduplicates_generated_log(spark, settings, tmp_path):
    write_log(
        tmp_path / "sample", "a.log", [log_line(second=n) for n in range(60)] + ["junk"]
    )
    traffic_settings = MockTrafficSettings(
        str(tmp_path / "sample"), target_lines=150, duplicate_percentage=20
    )
    grow_log_files(
        spark, traffic_settings, settings.log_folder, str(tmp_path / "unusable")
    )
    counts = dict(run_full_load(spark, settings).collect())
    assert (counts["raw_log_details"], counts["cleansed_log_details"]) == (150, 120)
    assert to_multiset(spark.read.text(str(tmp_path / "unusable"))) == {("junk",): 1}


def test_injects_exact_number_of_duplicates(spark, awkward_snapshot):
    distinct_lines = {
        row.line
        for row in read_table(spark, awkward_snapshot, "access_lines").collect()
    } - {None}
    rows = inject_duplicates(spark, awkward_snapshot).collect()
    originals, duplicates = (
        {row.line for row in rows if row.copy_no == copy_no} for copy_no in (1, 2)
    )
    assert len(rows) == len(originals) + len(duplicates) == len(distinct_lines)
    assert (
        len(duplicates) == len(distinct_lines) // 10
        and duplicates <= originals <= distinct_lines
    )


def test_injected_and_rendered_logs_are_written_and_sampling_is_unbiased(
    spark, shop_snapshot, tmp_path, monkeypatch
):
    monkeypatch.setattr(logs, "scratch_folder", lambda _, label: tmp_path / label)
    injected_df = inject_duplicates(spark, shop_snapshot)
    rendered_df = logs.render_access_log(spark, shop_snapshot)
    for label, lines_df in (
        ("planted", injected_df.select("line")),
        ("rendered", rendered_df.select("rendered")),
    ):
        assert to_multiset(
            read_log_files(spark, f"{tmp_path}/{label}/log").select("line")
        ) == to_multiset(lines_df)
    rows = injected_df.collect()
    distinct_lines = {
        row.line for row in read_table(spark, shop_snapshot, "access_lines").collect()
    }
    for substring in ("10.0.0.17 ", "POST", "/Jan/"):
        matching_lines = {line for line in distinct_lines if substring in (line or "")}
        for copy_no, expected_count in (
            (1, 0.9 * len(matching_lines)),
            (2, 0.1 * len(matching_lines)),
        ):
            sampled_count = sum(
                row.line in matching_lines and row.copy_no == copy_no for row in rows
            )
            assert abs(sampled_count - expected_count) <= 5 + 5 * expected_count**0.5


def test_rejects_duplicate_percentage_above_50(spark):
    with pytest.raises(ValueError, match="percentage"):
        replace_with_duplicates(make_lines_df(spark, ["a"]), percentage=51)

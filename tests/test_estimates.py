"""Tests that approximate aggregates match exact results within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date, timedelta

from pyspark.sql import functions as F

from logweir.functions.times import DAY
from logweir.plain_sql import prepend_shared_relations
from logweir.reports import estimates
from tests.compare import to_multiset, run_sql
from tests.made_up import detail, make_df


def exact(query: str, snapshot: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in run_sql(prepend_shared_relations(query), snapshot).to_pylist()
    ]


def is_within_tolerance(estimate: int, exact_count: int) -> bool:
    return (
        abs(estimate - exact_count) <= max(0.05 * exact_count, 2)
        if exact_count
        else estimate == 0
    )


def test_clients_and_targets_per_hour(spark, any_snapshot):
    expected = exact(
        "SELECT day_hour, count(*), count(DISTINCT client_ip), count(DISTINCT request) FROM timed_requests GROUP BY 1",
        any_snapshot,
    )
    actual = estimates.approx_clients_per_hour(spark, any_snapshot).collect()
    for row, (hour, requests, clients, targets) in zip(
        sorted(actual), sorted(expected), strict=True
    ):
        assert (row.day_hour, row.requests) == (hour, requests)
        assert is_within_tolerance(row.approx_clients, clients) and is_within_tolerance(
            row.approx_targets, targets
        )


def test_weekly_reach(spark, any_snapshot):
    clients = defaultdict(set)
    for day, section, client in exact(
        "SELECT log_date, section, client_ip FROM client_requests", any_snapshot
    ):
        clients[day, section].add(client)
    actual = estimates.approx_weekly_reach(spark, any_snapshot).collect()
    assert Counter(row[:2] for row in actual) == Counter(clients.keys())
    for day, section, daily_estimate, weekly_estimate in actual:
        weekly_clients = set().union(
            *(
                clients.get((day - timedelta(days=days_ago), section), ())
                for days_ago in range(7)
            )
        )
        assert is_within_tolerance(
            daily_estimate, len(clients[day, section])
        ) and is_within_tolerance(weekly_estimate, len(weekly_clients))


def test_incremental_reach_update_retains_sketches_of_earlier_days(spark, lake):
    estimates.update_reach(
        lake, make_df(spark, "curated_log_details", [detail(1, "a"), detail(2, "b")])
    )
    next_day_df = make_df(
        spark, "curated_log_details", [detail(3, "b", DAY), detail(4, "c", DAY)]
    )
    actual = to_multiset(estimates.update_reach(lake, next_day_df))
    assert actual == {(date(2024, 1, 1), "", 2, 2): 1, (date(2024, 1, 2), "", 2, 3): 1}


def test_size_percentiles(spark, any_snapshot):
    from_clause = "details WHERE origin = 'stored' AND bytes IS NOT NULL"
    sizes_by_section = dict(
        exact(
            f"SELECT section, list_sort(list(bytes)) FROM {from_clause} GROUP BY 1",
            any_snapshot,
        )
    )
    actual = estimates.approx_size_percentiles(spark, any_snapshot).collect()
    assert {row.section: row.responses for row in actual} == {
        section: len(sizes) for section, sizes in sizes_by_section.items()
    }
    for row in actual:
        for column, quantile in estimates.PERCENTILES.items():
            lower_rank, upper_rank = (
                bisect_fn(sizes_by_section[row.section], row[column])
                for bisect_fn in (bisect_left, bisect_right)
            )
            assert lower_rank < upper_rank
            assert (
                lower_rank <= (quantile + 0.002) * row.responses + 1
                and upper_rank >= (quantile - 0.002) * row.responses - 1
            )


def assert_heavy_hitters(
    estimated_counts: dict[str, int], exact_counts: dict[str, int]
) -> None:
    total = sum(exact_counts.values())
    assert {
        request for request, count in exact_counts.items() if count >= 0.005 * total
    } <= set(estimated_counts)
    for request, estimate in estimated_counts.items():
        assert (
            exact_counts[request] >= 0.004 * total
            and abs(estimate - exact_counts[request]) <= 0.001 * total
        )


def test_heavy_requests(spark, any_snapshot):
    exact_counts = dict(
        exact(
            "SELECT request, count(*) FROM stored_raw WHERE request IS NOT NULL GROUP BY 1",
            any_snapshot,
        )
    )
    assert_heavy_hitters(
        dict(estimates.approx_heavy_requests(spark, any_snapshot).collect()),
        exact_counts,
    )


def test_estimates_stay_within_tolerance_when_cardinality_exceeds_sketch_size(spark):
    id_col = F.col("id")
    request_col = (
        F.when(id_col < 1500, "/early")
        .when(id_col % 3 == 0, "/")
        .when(id_col % 175 == 1, "/not-quite")
    )
    requests_df = spark.range(300_000).select(
        request_col.otherwise(id_col.cast("string")).alias("request"),
        id_col.cast("string").alias("client_ip"),
        F.lit("01/01/2024 00:00:00").alias("datetime"),
    )
    exact_counts = Counter(requests_df.toArrow()["request"].to_pylist())
    assert_heavy_hitters(
        dict(estimates.estimate_heavy_requests(requests_df).collect()), exact_counts
    )
    (hourly_row,) = estimates.estimate_hours(requests_df).collect()
    assert is_within_tolerance(
        hourly_row.approx_clients, 300_000
    ) and is_within_tolerance(hourly_row.approx_targets, len(exact_counts))

"""Tests for the models, using held-out data and synthetic traffic with known results."""

from datetime import date, datetime
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql import functions as F

from logweir.functions.times import DAY, HOUR
from logweir.models import clusters, crawlers, forecast, outliers, routes
from logweir.operators.timeline import with_layer_time
from logweir.sources.snapshot import read_table
from tests.compare import to_multiset
from tests.made_up import detail, make_df

TEST_START_DATE = date(2024, 1, 12)


def test_classifier_detects_held_out_crawlers_without_label_leakage(
    spark, large_snapshot
):
    curated, labels = (
        read_table(spark, large_snapshot, name)
        for name in ("curated_log_details", "crawler_labels")
    )
    scores = crawlers.score_crawlers(curated, labels, TEST_START_DATE)
    held_out = scores.filter("label_use = 'test'").join(labels, "client_ip").collect()
    crawler_scores, human_scores = (
        np.array([row.score for row in held_out if row.is_crawler is label])
        for label in (True, False)
    )
    assert min(len(crawler_scores), len(human_scores)) >= 30
    assert (np.sign(crawler_scores[:, None] - human_scores).mean() + 1) / 2 >= 0.85

    flipped_labels = labels.withColumn(
        "is_crawler", F.col("is_crawler") == (F.col("reviewed_on") < TEST_START_DATE)
    )
    assert to_multiset(
        crawlers.score_crawlers(curated, flipped_labels, TEST_START_DATE)
    ) == to_multiset(scores)


def test_every_client_gets_a_score(spark, any_snapshot):
    clients = (
        read_table(spark, any_snapshot, "curated_log_details")
        .dropna(subset="client_ip")
        .groupBy("client_ip")
    )
    result = crawlers.crawler_classifier(spark, any_snapshot).collect()
    assert sorted(row[:2] for row in result) == sorted(
        map(tuple, clients.count().collect())
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in result
    )


def test_single_class_training_labels_give_neutral_scores(spark):
    curated = make_df(
        spark, "curated_log_details", [detail(1, "a"), detail(2, "b", second=None)]
    )
    labels = make_df(
        spark,
        "crawler_labels",
        [("a", True, date(2024, 1, 5)), ("b", False, TEST_START_DATE)],
    )
    result = to_multiset(crawlers.score_crawlers(curated, labels, TEST_START_DATE))
    assert result == {("a", 1, "train", 0.5, True): 1, ("b", 1, "test", 0.5, True): 1}


def compute_squared_centroid_distances(
    points: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's squared distances to all centroids and to its assigned centroid."""
    cluster_ids, assigned_indices = np.unique(labels, return_inverse=True)
    centroids = np.array(
        [points[labels == cluster_id].mean(axis=0) for cluster_id in cluster_ids]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    return distances, distances[np.arange(len(points)), assigned_indices]


def compute_best_kmeans_cost(points: np.ndarray) -> float:
    rng, costs = np.random.default_rng(6), []
    for _ in range(60):
        labels = (
            ((points[:, None] - rng.choice(np.unique(points, axis=0), 5, False)) ** 2)
            .sum(axis=2)
            .argmin(axis=1)
        )
        for _ in range(30):
            labels = compute_squared_centroid_distances(points, labels)[0].argmin(
                axis=1
            )
        costs.append(compute_squared_centroid_distances(points, labels)[1].sum())
    return min(costs)


@pytest.mark.parametrize("snapshot", ["shop_snapshot", "awkward_snapshot"])
def test_clustering_cost_is_close_to_reference_kmeans(request, spark, snapshot):
    result = clusters.client_behaviour_clusters(
        spark, request.getfixturevalue(snapshot)
    ).collect()
    points = np.log1p([[row[name] for name in clusters.MEASURES] for row in result])
    labels = np.array([row.cluster_id for row in result])
    all_distances, assigned_distances = compute_squared_centroid_distances(
        points, labels
    )
    assert set(labels) == set(range(5))
    assert assigned_distances.sum() <= 1.3 * compute_best_kmeans_cost(points)
    assert (assigned_distances <= all_distances.min(axis=1) + 1e-12).mean() >= 0.95


@pytest.mark.parametrize("gets", [[], [3], [-1, 0, 5, 5, 90]])
def test_fewer_than_k_distinct_points_get_one_cluster_each(spark, gets):
    rows = [
        (n, "01/01/2024 00", f"client {n}", count, 0, 0) for n, count in enumerate(gets)
    ]
    result = clusters.cluster_clients(
        make_df(spark, "device_hour_history", rows)
    ).collect()
    pairs = {(max(row.no_get, 0), row.cluster_id) for row in result}
    assert len(result) == len(gets) and len(pairs) == len(dict(pairs)) == len(
        {cluster_id for _, cluster_id in pairs}
    )


@pytest.mark.parametrize(("history_days", "strays"), [(99, 0), (10, 12), (10, 200)])
def test_forecast_beats_previous_week_mean_baseline(
    spark, large_snapshot, history_days, strays
):
    shop = read_table(spark, large_snapshot, "curated_log_details")
    recent = with_layer_time(shop).filter(
        F.col("log_date") >= F.date_sub(F.lit("2023-12-29"), history_days)
    )
    outlier_df = make_df(
        spark,
        "curated_log_details",
        [detail(n, second=-(700 + 11 * n) * DAY) for n in range(strays)],
    )
    curated = recent.select(*shop.columns).union(outlier_df) if strays else shop
    result = forecast.backtest_last_week(curated).collect()
    first_day = min(
        datetime.strptime(row.day_hour, "%m/%d/%Y %H") for row in result
    ).date()
    hourly_counts = forecast.hourly_requests(curated).collect()
    baseline = (
        sum(
            row.requests
            for row in hourly_counts
            if 1 <= (first_day - row.log_date).days <= 7
        )
        / 168
    )
    assert len(result) == 168
    mae = fmean(abs(row.forecast - row.requests) for row in result)
    assert mae <= 0.9 * fmean(abs(baseline - row.requests) for row in result)


def test_forecast_ignores_held_out_week_and_outlier_dates(spark):
    history = [day * DAY + 9 * HOUR for day in range(14) for _ in range(20)]
    seconds = [*history, -10_000 * DAY, None, *[20 * DAY] * 500]
    curated = make_df(
        spark,
        "curated_log_details",
        [detail(n, second=second) for n, second in enumerate(seconds)],
    )
    result = forecast.backtest_last_week(curated).collect()
    assert len(result) == 168 and sum(row.requests for row in result) == 500
    assert all(
        row.forecast == (20 if row.day_hour.endswith(" 09") else 0) for row in result
    )


@pytest.mark.parametrize(("rows", "hours"), [([], 0), ([detail(1)], 168)])
def test_forecast_is_zero_without_history(spark, rows, hours):
    result = forecast.backtest_last_week(
        make_df(spark, "curated_log_details", rows)
    ).collect()
    assert [row.forecast for row in result] == [0] * hours


def test_synthetic_attackers_get_highest_outlier_scores(spark, shop_snapshot):
    scanner = [
        detail(
            n, "scanner", n, request=f"/{n}.php", status=404, agent=None, referred="N"
        )
        for n in range(200)
    ]
    brute_force = [
        detail(n, "guesser", n, "POST", "/login", 401, referred="N") for n in range(200)
    ]
    edge_cases = [detail(0, "visitor"), detail(1, None), detail(2, "untimed", None)]
    injected_df = make_df(
        spark, "curated_log_details", scanner + brute_force + edge_cases
    )
    curated = read_table(spark, shop_snapshot, "curated_log_details").union(injected_df)
    result = outliers.score_device_hours(curated).collect()
    by_client = {row.client_ip: row for row in result}
    assert {
        row.client_ip for row in sorted(result, key=lambda row: -row.score)[:2]
    } == {"scanner", "guesser"}
    assert (
        by_client["scanner"].flagged
        and by_client["guesser"].flagged
        and by_client["visitor"].score == 0
    )
    assert fmean(row.flagged for row in result) < 0.02 and not by_client.keys() & {
        None,
        "untimed",
    }


def test_empty_input_gives_no_device_hours(spark, empty_snapshot):
    assert outliers.unusual_device_hours(spark, empty_snapshot).isEmpty()


def test_route_templates_are_inferred_from_paths(spark):
    expected = {
        "/": "/",
        "/basket": "/basket",
        "/help/returns": "/help/returns",
        "/help/sizes": "/help/sizes",
    }
    expected |= {f"/item/{n}/name{n}": "/item/*/*" for n in range(40)}
    expected |= {
        f"/media/{n}/{file}": f"/media/*/{file}"
        for n in range(40)
        for file in ("small.jpg", "large.jpg")
    }
    targets = [*expected, *["/item/1/name1?colour=red"] * 500, "*", "", None]
    raw = spark.createDataFrame(
        [(target, "200") for target in targets], "request string, status_code string"
    )
    assert (
        dict(routes.assign_templates(raw).select("path", "template").collect())
        == expected
    )


def test_recurring_route_keeps_its_template_despite_low_traffic_share(spark):
    target = "CASE WHEN id < 2 THEN '/typo' WHEN id < 52 THEN '/returns/' || id ELSE '/item/' || id % 99 END AS request"
    result = routes.report_routes(
        spark.range(400_000).selectExpr(target, "'200' AS status_code")
    )
    assert dict(result.select("template", "requests").collect()) == {
        "/*": 2,
        "/returns/*": 50,
        "/item/*": 399_948,
    }


def test_every_path_request_has_one_matching_template(spark, any_snapshot):
    result = routes.request_templates(spark, any_snapshot).collect()
    raw = read_table(spark, any_snapshot, "raw_log_details")
    assert (
        sum(row.requests for row in result)
        == raw.filter(F.col("request").startswith("/")).count()
    )
    for row in result:
        segments = zip(
            row.template.split("/"), row.example_path.split("/"), strict=True
        )
        assert all(
            template_segment in ("*", path_segment)
            for template_segment, path_segment in segments
        )

"""Tests for quality filtering and robust covariance estimation. The low-quality texts are synthetic."""

import math
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from logweir.llm.covariance import (
    chi_square_quantile,
    chi_square_cdf,
    fit_robust_covariance,
)
from logweir.llm.quality import drop_low_quality, evaluate_quality, text_statistics
from logweir.llm.statements import TEXT_STATISTICS_SQL
from logweir.llm.trials import quality_verdicts
from tests.compare import assert_same_rows
from tests.llm.made_up import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    sorted_tuples,
    edge_case_documents,
    check_and_drop_conflicting_columns,
    prose,
)
from tests.llm.plain_sql import run_corpus_sql


def brute_force_counts(text: str) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    symbol_count = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_text_statistics_match_brute_force_on_edge_cases(spark):
    texts = [
        "a a a a a",
        "a a a a a a",
        "a b c d e x a b c d e",
        "ab c d e f a bc d e f",
        "x\nx\nx\r\n\n\n \n <#>",
    ]
    texts += [
        f"{LONG_TEXT} {LONG_TEXT[:9999]}",
        *(text for _, text, *_ in EDGE_CASE_ROWS),
    ]
    rows = (
        documents(spark, enumerate(texts))
        .select("doc_id", text_statistics(F.col("text")))
        .collect()
    )
    assert [counts[:5] for _, counts in sorted(rows)] == [
        brute_force_counts(text or "") for text in texts
    ]


def test_corpus_verdicts_match_reference_sql_and_held_out_labels(spark, shop_snapshot):
    verdicts = quality_verdicts(spark, shop_snapshot).toArrow()
    expected = run_corpus_sql(TEXT_STATISTICS_SQL, shop_snapshot)
    assert_same_rows(verdicts.select(expected.column_names), expected)
    labelled_rows = verdicts.join(
        run_corpus_sql("FROM labels", shop_snapshot), "doc_id", join_type="inner"
    ).to_pylist()
    assert not any(row["kept"] for row in labelled_rows if row["base_failed"])
    confusion_matrix = Counter(
        (row["quality"], row["kept"]) for row in labelled_rows if not row["base_failed"]
    )
    assert (
        confusion_matrix[1, True] > 50 * confusion_matrix[1, False]
        and confusion_matrix[0, False] > 9 * confusion_matrix[0, True]
    )


def test_chi_square_quantiles_match_reference_values():
    assert chi_square_quantile(0.975, 6) == pytest.approx(14.4494, abs=1e-4)
    assert chi_square_quantile(0.95, 1) == pytest.approx(3.8415, abs=1e-4)


def test_robust_covariance_uses_one_of_two_lowest_determinant_subsets(spark):
    def fit(
        subset: np.ndarray, support_fraction: float
    ) -> tuple[np.ndarray, np.ndarray]:
        consistency_factor = support_fraction / chi_square_cdf(
            -2 * math.log(1 - support_fraction), 4
        )
        return subset.mean(0), consistency_factor * np.cov(
            subset.T, bias=True
        ) + 1e-4 * np.eye(2)

    def reweight(
        points: np.ndarray, center: np.ndarray, covariance: np.ndarray
    ) -> np.ndarray:
        squared_distances = np.einsum(
            "ij,jk,ik->i", points - center, np.linalg.inv(covariance), points - center
        )
        center, covariance = fit(
            points[squared_distances <= -2 * math.log(0.025)], 0.975
        )
        return np.r_[center, np.linalg.inv(covariance).ravel()]

    rng = np.random.default_rng(3)
    cohorts = [
        np.vstack(
            [
                rng.multivariate_normal([n, 0], [[1, 0.9], [0.9, 1]], 13),
                rng.normal([n + 3, -3], 0.1, (3, 2)),
            ]
        )
        for n in range(2)
    ]
    rows = [
        (n, *member)
        for n, points in enumerate(cohorts)
        for member in enumerate(points.tolist())
    ]
    points_df = spark.createDataFrame(
        pa.table(list(zip(*rows)), ["cohort", "member", "point"])
    )
    models = fit_robust_covariance(points_df, noise=[0.01, 0.01]).collect()
    for model, points in zip(sorted(models), cohorts, strict=True):
        estimates = (fit(np.array(subset), 0.75) for subset in combinations(points, 12))
        best_estimates = sorted(
            estimates, key=lambda estimate: np.linalg.det(estimate[1])
        )[:2]
        assert any(
            np.allclose(model.center + model.precision, reweight(points, *estimate))
            for estimate in best_estimates
        )


def test_outliers_are_detected_per_source_without_bias_from_duplicates(
    spark, no_broadcasts
):
    def make_tabular_text(seed: int) -> str:
        return prose(seed).replace(" ", " | ")

    inliers = [(n, prose(n), "en", "prose") for n in range(90)] + [
        (100 + n, make_tabular_text(n), "xx", None) for n in range(60)
    ]
    outliers = [(200 + n, make_tabular_text(0), "en", "prose") for n in range(150)] + [
        (400, prose(0), "xx", None)
    ]
    rare_source_rows = [
        (500, prose(500), "en", "rare"),
        (401, make_tabular_text(1), "en", "rare"),
    ]
    verdicts = evaluate_quality(
        documents(spark, inliers + outliers + rare_source_rows)
    ).collect()
    assert {row.doc_id for row in verdicts if not row.kept} == {
        *range(200, 350),
        400,
        401,
    }
    assert all(row.distance is not None for row in verdicts)


def test_handles_edge_case_documents(spark):
    assert check_and_drop_conflicting_columns(
        drop_low_quality(edge_case_documents(spark))
    ) == sorted_tuples(EDGE_CASE_ROWS[3:8])

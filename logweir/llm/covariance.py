"""Per-cohort minimum covariance determinant (MCD) estimation using only DataFrame operations.

The MCD estimate is the mean and covariance of the fixed-size subset of a cohort with the smallest covariance
determinant. Concentration steps (Rousseeuw and Van Driessen, 1999) converge to a local minimum from each of two
deterministic initializations, and the better result is reweighted. Each step is a single pre-aggregated pass over all
points. Neither points nor cohorts are collected to the driver.
"""

import math
from collections.abc import Sequence
from itertools import combinations_with_replacement, product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweir.llm.lookups import join_lookup
from logweir.sources.scratch import checkpoint

# Points are binned by distance from the center. The bin that straddles the support cutoff gets a fractional weight.
_BINS_PER_DOUBLING = 64
_REWEIGHTING_QUANTILE = 0.975
_LOG_DETERMINANT_TOLERANCE = 0.01


def chi_square_cdf(value: float, dof: int) -> float:
    """Compute the chi-square CDF using the series expansion of the incomplete gamma function."""
    shape, half = dof / 2, value / 2
    return sum(
        math.exp((shape + k) * math.log(half) - half - math.lgamma(shape + k + 1))
        for k in range(500)
    )


def chi_square_quantile(probability: float, dof: int) -> float:
    low, high = 0.0, 400.0
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if chi_square_cdf(middle, dof) < probability
            else (low, middle)
        )
    return high


def squared_mahalanobis(dimensions: int) -> Column:
    """Return the squared Mahalanobis distance of ``point`` given a model's ``center`` and ``precision``."""
    offsets = [f"(point[{i}] - center[{i}])" for i in range(dimensions)]
    terms = (
        f"{1 if i == j else 2} * precision[{i * dimensions + j}] * {offsets[i]} * {offsets[j]}"
        for i, j in combinations_with_replacement(range(dimensions), 2)
    )
    return F.expr(" + ".join(terms))


def fit_robust_covariance(
    points: DataFrame,
    noise: Sequence[float],
    support: float = 0.75,
    max_steps: int = 30,
) -> DataFrame:
    """Estimate each cohort's ``center`` and row-major ``precision`` matrix.

    `points` holds materialized (``cohort``, ``member``, ``point``) rows. `support` is the fraction of each cohort used
    for the fit; the rest may be arbitrary outliers. `noise` is a per-dimension standard deviation that regularizes
    each covariance, keeping it invertible when most points are identical. Iteration stops when no determinant
    decreases by more than 1%, or after `max_steps`.
    """
    if not 0.5 <= support < 1 or min(noise) <= 0:
        raise ValueError(
            "support must be at least 0.5 and under 1, and all noise positive"
        )
    models = _initial_models(points, noise)
    for _ in range(max_steps):
        models = checkpoint(_concentration_step(points, models, noise, support))
        if models.filter(
            F.col("previous") - F.col("log_determinant") > _LOG_DETERMINANT_TOLERANCE
        ).isEmpty():
            break
    best = F.min_by(
        F.struct("center", "precision"),
        F.struct(F.round("log_determinant", 9), "start"),
    )
    models = models.groupBy("cohort").agg(best.alias("best")).select("cohort", "best.*")
    inliers = join_lookup(points, models, "cohort", spread_by="member").filter(
        squared_mahalanobis(len(noise))
        <= chi_square_quantile(_REWEIGHTING_QUANTILE, len(noise))
    )
    moments = inliers.groupBy("cohort").agg(*_moment_aggs(len(noise)))
    return _fit_from_moments(
        moments,
        ["cohort"],
        noise,
        _consistency_factor(_REWEIGHTING_QUANTILE, len(noise)),
    ).drop("log_determinant")


def _moment_terms(dimensions: int) -> dict[str, str]:
    pairs = combinations_with_replacement(range(dimensions), 2)
    first_order = {f"sum_{i}": f"point[{i}]" for i in range(dimensions)}
    return {
        "n": "1D",
        **first_order,
        **{f"sum_{i}_{j}": f"point[{i}] * point[{j}]" for i, j in pairs},
    }


def _moment_aggs(dimensions: int) -> list[Column]:
    return [
        F.expr(f"sum({term}) AS {name}")
        for name, term in _moment_terms(dimensions).items()
    ]


def _consistency_factor(fraction: float, dimensions: int) -> float:
    """Return the bias correction for a covariance estimated from the central `fraction` of a normal distribution."""
    return fraction / chi_square_cdf(
        chi_square_quantile(fraction, dimensions), dimensions + 2
    )


def _initial_models(points: DataFrame, noise: Sequence[float]) -> DataFrame:
    """Build two initial models per cohort: medians with IQR-based scales, and the sample mean and covariance."""
    axes = range(len(noise))
    # Round to a fraction of the noise to limit the distinct values an exact percentile must hold in memory.
    quartiles = (
        F.expr(
            f"percentile(rint(point[{i}] / {noise[i] / 8}D) * {noise[i] / 8}D, array(0.25, 0.5, 0.75)) AS q{i}"
        )
        for i in axes
    )
    diagonal = (
        (
            f"1 / (pow((q{i}[2] - q{i}[0]) / 1.349, 2) + {noise[i] ** 2}D)"
            if i == j
            else "0D"
        )
        for i, j in product(axes, axes)
    )
    summary = points.groupBy("cohort").agg(*quartiles, *_moment_aggs(len(noise)))
    return _fit_from_moments(
        summary, ["cohort", *(f"q{i}" for i in axes)], noise, 1.0
    ).selectExpr(
        "cohort",
        f"""stack(2, 'median', array({", ".join(f"q{i}[1]" for i in axes)}), array({", ".join(diagonal)}),
                     'mean', center, precision) AS (start, center, precision)""",
        "double('inf') AS log_determinant",
    )


def _concentration_step(
    points: DataFrame, models: DataFrame, noise: Sequence[float], support: float
) -> DataFrame:
    """Refit each model on the `support` fraction of its cohort with the smallest Mahalanobis distances."""
    dimensions = len(noise)
    model_keys = ["cohort", "start", "previous"]
    models = models.select(
        "cohort",
        "start",
        "center",
        "precision",
        F.col("log_determinant").alias("previous"),
    )
    distance_bin = F.floor(
        F.log2(1 + squared_mahalanobis(dimensions)) * _BINS_PER_DOUBLING
    ).alias("ring")
    bins = (
        join_lookup(points, models, "cohort", spread_by="member")
        .groupBy(*model_keys, distance_bin)
        .agg(*_moment_aggs(dimensions))
    )
    window = Window.partitionBy(*model_keys)
    support_size = F.ceil(F.sum("n").over(window) * support)
    cumulative_count = F.sum("n").over(window.orderBy("ring"))
    weighted_bins = bins.withColumn(
        "weight",
        F.least(F.lit(1.0), 1 + (support_size - cumulative_count) / F.col("n")),
    )
    sums = (
        F.expr(f"sum(weight * {name}) AS {name}") for name in _moment_terms(dimensions)
    )
    return _fit_from_moments(
        weighted_bins.filter("weight > 0").groupBy(*model_keys).agg(*sums),
        model_keys,
        noise,
        _consistency_factor(support, dimensions),
    )


def _fit_from_moments(
    moments: DataFrame, keep_cols: Sequence[str], noise: Sequence[float], scale: float
) -> DataFrame:
    """Fit models from moment sums. The sweep operator yields the covariance's negated inverse and its determinant."""
    size, axes = len(noise), range(len(noise))
    covariance = ", ".join(
        f"{scale}D * (sum_{min(i, j)}_{max(i, j)} - sum_{i} * sum_{j} / n) / n + {noise[i] ** 2 if i == j else 0}D"
        for i, j in product(axes, axes)
    )
    pivot = f"state.cells[k * {size + 1}]"
    row = f"int(at div {size})"
    col = f"at % {size}"
    sweep_expr = f"""aggregate(
        sequence(0, {size - 1}),
        named_struct('cells', array({covariance}), 'log_determinant', 0D),
        (state, k) -> named_struct(
            'cells', transform(state.cells, (cell, at) -> CASE
                WHEN {row} = k AND {col} = k THEN -1 / {pivot}
                WHEN {row} = k OR {col} = k THEN cell / {pivot}
                ELSE cell - state.cells[{row} * {size} + k] * state.cells[k * {size} + {col}] / {pivot} END),
            'log_determinant', state.log_determinant + ln({pivot})))"""
    center = f"array({', '.join(f'sum_{i} / n' for i in axes)}) AS center"
    return moments.selectExpr(*keep_cols, center, f"{sweep_expr} AS swept").selectExpr(
        *keep_cols,
        "center",
        "transform(swept.cells, cell -> -cell) AS precision",
        "swept.log_determinant",
    )

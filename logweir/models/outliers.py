"""Unsupervised outlier detection on hourly device activity."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logweir.functions.literals import literal_array
from logweir.functions.times import format_hour_label
from logweir.models.behaviour import aggregate_device_hours
from logweir.sources.scratch import materialize
from logweir.sources.snapshot import read_table

# Hourly counts for which high values suggest abuse.
SIGNALS = (
    "requests",
    "no_referrer",
    "post",
    "head",
    "odd_method",
    "not_found",
    "refused",
    "no_agent",
)
# Counts are binned on a log2 scale with four levels per doubling, so a signal has at most 253 levels.
LEVELS_PER_DOUBLING = 4
# Maximum share of device hours flagged for review.
REVIEW_SHARE = 0.01
SCORE_DECIMALS = 2


def score_device_hours(
    curated: DataFrame, review_share: float = REVIEW_SHARE
) -> DataFrame:
    """Compute an outlier score per client and hour, and report the top contributor as ``main_signal``.

    A signal's surprisal is the negative log10 of the share of device hours in which it is at least as high, and the
    score is the sum of the surprisals (based on Li et al., "ECOD", 2022). The method is non-parametric, so abusive
    clients cannot skew the baseline through the magnitude of their counts.
    """
    hourly_df = materialize(
        aggregate_device_hours(curated)
        .dropna(subset="hour")
        .select("hour", "client_ip", *SIGNALS)
    )
    levels = {
        name: F.floor(F.log2(F.col(name) + 1) * LEVELS_PER_DOUBLING).cast("int")
        for name in SIGNALS
    }
    tables = _fit_surprisal_tables(hourly_df.withColumns(levels))
    surprisals = {
        name: F.get(literal_array(tables[name], "double"), levels[name])
        for name in SIGNALS
    }
    top_signal = F.greatest(
        *(
            F.struct(surprisals[name].alias("surprise"), F.lit(name).alias("name"))
            for name in SIGNALS
        )
    )
    scored_df = hourly_df.select(
        format_hour_label(F.col("hour")).alias("day_hour"),
        "client_ip",
        "requests",
        F.round(sum(surprisals.values()), SCORE_DECIMALS).alias("score"),
        F.when(top_signal["surprise"] > 0, top_signal["name"]).alias("main_signal"),
    )
    # An exact percentile keeps one count per distinct value, and rounded scores have a few thousand at most.
    (threshold,) = scored_df.agg(F.percentile("score", 1 - review_share)).first()
    return scored_df.withColumn("flagged", F.col("score") > F.lit(threshold))


def _fit_surprisal_tables(levels_df: DataFrame) -> dict[str, list[float]]:
    """Build a lookup table per signal with the surprisal of every observed level."""
    signal_window = Window.partitionBy("signal")
    tail_probability = F.sum("count").over(
        signal_window.orderBy(F.desc("level"))
    ) / F.sum("count").over(signal_window)
    histogram_df = (
        levels_df.unpivot([], list(SIGNALS), "signal", "level")
        .groupBy("signal", "level")
        .count()
    )
    tables = {name: [0.0] * (64 * LEVELS_PER_DOUBLING) for name in SIGNALS}
    for name, level, surprisal in histogram_df.select(
        "signal", "level", F.log10(1 / tail_probability)
    ).collect():
        tables[name][level] = surprisal
    return tables


def unusual_device_hours(spark: SparkSession, snapshot: str) -> DataFrame:
    """Score every device hour for abuse and report the main contributing signal."""
    return score_device_hours(read_table(spark, snapshot, "curated_log_details"))

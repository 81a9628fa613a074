"""One-week forecast of hourly requests, based on daily and weekly seasonality."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logweir.reports.clients import DAYS_PER_WEEK
from logweir.reports.traffic import day_hour_label, every_hour_of_day, hourly_requests
from logweir.sources.scratch import checkpoint
from logweir.sources.snapshot import read_table

# Weights decay to a quarter over this many days, counting back from the day before the forecast week.
DECAY_DAYS = 4 * DAYS_PER_WEEK


def forecast_week(hourly_df: DataFrame, first_day: date) -> DataFrame:
    """Return the ``forecast`` for each hour of the week starting on `first_day`, based on earlier `hourly_requests`.

    The forecast is the weighted median for the hour of day, times a day-of-week factor. Medians are robust to outages
    and spikes. Every earlier day is weighted by the square root of its traffic, decayed by age, so outlier dates have
    negligible influence however many there are. The factor is shrunk towards 1 with a pseudo-count of one day.
    """
    start_date = F.lit(str(first_day)).cast("date")
    daily_total = F.sum("requests").over(Window.partitionBy("log_date"))
    weight = (
        F.sqrt(daily_total)
        / (1 + (F.datediff(start_date, "log_date") - 1) / DECAY_DAYS) ** 2
    )
    history_df = hourly_df.filter(F.col("log_date") < start_date).withColumn(
        "weight", weight
    )
    baseline_df = _weighted_medians(
        history_df, "hour_of_day", "requests"
    ).withColumnRenamed("median", "usual")
    daily = history_df.join(baseline_df, "hour_of_day").groupBy(
        "log_date", F.expr("weight / heaviest AS weight")
    )
    daily = daily.agg(F.try_divide(F.sum("requests"), F.sum("usual")).alias("ratio"))
    weekday_factors_df = _weighted_medians(
        daily.withColumn("weekday", F.weekday("log_date")), "weekday", "ratio"
    ).selectExpr("weekday", "(median * evidence + 1) / (evidence + 1) AS factor")
    forecast = F.coalesce("usual", F.lit(0.0)) * F.coalesce("factor", F.lit(1.0))
    return (
        hourly_df.sparkSession.range(DAYS_PER_WEEK, numPartitions=1)
        .select(
            F.date_add(start_date, F.col("id").cast("int")).alias("log_date"),
            every_hour_of_day(),
        )
        .withColumn("weekday", F.weekday("log_date"))
        .join(baseline_df, "hour_of_day", "left")
        .join(weekday_factors_df, "weekday", "left")
        .select("log_date", "hour_of_day", forecast.alias("forecast"))
    )


def _weighted_medians(df: DataFrame, group_col: str, value_col: str) -> DataFrame:
    """Return the weighted ``median``, total weight (``evidence``) and max weight (``heaviest``) per group of days."""
    group_window = Window.partitionBy(group_col)
    in_upper_half = 2 * F.sum("weight").over(group_window.orderBy(value_col)) >= F.sum(
        "weight"
    ).over(group_window)
    return (
        df.withColumn("upper", F.when(in_upper_half, F.col(value_col)))
        .groupBy(group_col)
        .agg(
            F.min("upper").alias("median"),
            F.sum("weight").alias("evidence"),
            F.max("weight").alias("heaviest"),
        )
    )


def backtest_last_week(curated: DataFrame) -> DataFrame:
    """Return actual hourly requests for the latest seven days, alongside a forecast made from earlier data only."""
    hourly_df = checkpoint(hourly_requests(curated))
    (last_day,) = hourly_df.agg(F.max("log_date")).first()
    if last_day is None:
        return hourly_df.select(
            day_hour_label(), "requests", F.lit(0.0).alias("forecast")
        )
    forecast_df = forecast_week(hourly_df, last_day - timedelta(days=DAYS_PER_WEEK - 1))
    return forecast_df.join(hourly_df, ["log_date", "hour_of_day"], "left").select(
        day_hour_label(), F.coalesce("requests", F.lit(0)).alias("requests"), "forecast"
    )


def hourly_traffic_forecast(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return a week of forecast and actual hourly requests, for capacity planning."""
    return backtest_last_week(read_table(spark, snapshot, "curated_log_details"))

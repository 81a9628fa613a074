"""Behaviour-based crawler classifier, trained on labels assigned by operators."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.models.behaviour import aggregate_device_hours, request_flags
from logweir.sources.scratch import checkpoint
from logweir.sources.snapshot import SNAPSHOT_COLUMNS, read_table
from logweir.tables import ddl

UNDECIDED_SCORE = 0.5
# Some labels are wrong; regularization keeps the model from overfitting to them.
REGULARIZATION = 0.02
# Partial sums are combined in nondeterministic order during training; rounding hides the floating-point noise.
SCORE_DECIMALS = 6


def read_verdicts(spark: SparkSession, path: str) -> DataFrame:
    """Read operator labels from Parquet, one per ``client_ip``. ``is_crawler`` is null for undecided clients."""
    return spark.read.schema(ddl(SNAPSHOT_COLUMNS["crawler_labels"])).parquet(path)


def build_client_features(curated_df: DataFrame) -> DataFrame:
    """Return each client's ``requests`` and ``features``: its volume, request rate and share of each request flag."""
    total_requests = F.sum("requests")
    volume_features = [
        F.log1p(total_requests),
        F.log1p(F.count("hour")),
        F.log1p(F.max("requests")),
    ]
    flag_shares = [F.sum(name) / total_requests for name in request_flags()]
    features = F.array(*volume_features, *flag_shares)
    return (
        aggregate_device_hours(curated_df)
        .groupBy("client_ip")
        .agg(total_requests.alias("requests"), features.alias("features"))
    )


def score_crawlers(
    curated_df: DataFrame, labels_df: DataFrame, test_from: date
) -> DataFrame:
    """Score every client from 0 to 1 with a logistic regression.

    Only labels assigned before `test_from` are used for training. Later ones are marked ``test`` in ``label_use`` and
    held out for evaluation. Unless the training set contains both classes, every client gets `UNDECIDED_SCORE`.
    """
    label_use = (
        F.when(F.col("is_crawler").isNull(), "none")
        .when(F.col("reviewed_on") < test_from, "train")
        .otherwise("test")
    )
    labelled_df = (
        build_client_features(curated_df)
        .join(labels_df, "client_ip", "left")
        .withColumn("label_use", label_use)
    )
    clients_df = checkpoint(labelled_df)
    score = _fit_score_expression(clients_df.filter(F.col("label_use") == "train"))
    scored_df = clients_df.select(
        "client_ip", "requests", "label_use", score.alias("score")
    )
    return scored_df.withColumn("predicted", F.col("score") >= UNDECIDED_SCORE)


def _fit_score_expression(train_df: DataFrame) -> Column:
    """Fit the model and return it as a scoring expression over ``features``."""
    examples_df = train_df.select(
        array_to_vector("features").alias("features"),
        F.col("is_crawler").cast("double").alias("label"),
    )
    if examples_df.select("label").distinct().count() < 2:
        return F.lit(UNDECIDED_SCORE)
    model = LogisticRegression(regParam=REGULARIZATION, maxIter=30, tol=1e-4).fit(
        examples_df
    )
    weighted_features = (
        F.col("features")[i] * float(weight)
        for i, weight in enumerate(model.coefficients.toArray())
    )
    return F.round(
        1 / (1 + F.exp(-sum(weighted_features, start=model.intercept))), SCORE_DECIMALS
    )


def crawler_classifier(
    spark: SparkSession, snapshot: str, test_from: date = date(2024, 1, 12)
) -> DataFrame:
    """Compute a crawler score for every device, including those that spoof a browser user agent."""
    curated_df = read_table(spark, snapshot, "curated_log_details")
    return score_crawlers(
        curated_df, read_table(spark, snapshot, "crawler_labels"), test_from
    )

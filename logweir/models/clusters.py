"""Device clustering with k-means."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.functions.draws import DEFAULT_SEED
from logweir.functions.literals import literal_array
from logweir.functions.requests import COUNTED_METHODS, method_sum_aggs
from logweir.session import run_concurrently
from logweir.sources.scratch import checkpoint_and_count
from logweir.sources.snapshot import read_table

MEASURES = (*COUNTED_METHODS, "active_hours")
# K-means can converge to a poor local optimum, so run it several times and keep the lowest-cost model.
NUM_INITIALIZATIONS = 6


def cluster_clients(
    per_device_df: DataFrame, num_clusters: int = 5, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return each client's method totals and active hours, with a ``cluster_id`` based on their log-scaled values.

    Most clients have small counts and share a feature vector with many others, so the model is fitted to the distinct
    points, weighted by client count. That gives the same objective from far fewer rows.
    """
    clients_df = (
        per_device_df.dropna(subset="client_ip")
        .groupBy("client_ip")
        .agg(*method_sum_aggs(), F.count("*").alias("active_hours"))
    )
    features = F.array(
        *(F.log1p(F.greatest(F.col(name), F.lit(0))) for name in MEASURES)
    )
    weighted_df = (
        clients_df.groupBy(features.alias("point"))
        .agg(F.count("*").alias("clients"))
        .sortWithinPartitions("point")
    )
    points_df, point_count = checkpoint_and_count(
        weighted_df.select(array_to_vector("point").alias("features"), "clients")
    )
    if point_count <= num_clusters:
        centroids = sorted(row.features.tolist() for row in points_df.collect())
        centroid_position = F.array_position(
            literal_array(centroids, "array<double>"), features
        )
        return clients_df.withColumn("cluster_id", centroid_position.cast("int") - 1)
    make_kmeans = partial(
        KMeans,
        k=num_clusters,
        weightCol="clients",
        predictionCol="cluster_id",
        tol=1e-3,
        maxIter=50,
    )
    # With initSteps below k, a few outliers can leave Spark with too few centroids, which makes the fit fail.
    estimators = [
        make_kmeans(seed=seed + i, initSteps=num_clusters)
        for i in range(NUM_INITIALIZATIONS)
    ]
    models = run_concurrently(
        per_device_df.sparkSession,
        *(partial(estimator.fit, points_df) for estimator in estimators)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(
        clients_df.withColumn("features", array_to_vector(features))
    ).drop("features")


def client_behaviour_clusters(spark: SparkSession, snapshot: str) -> DataFrame:
    """Group devices into five clusters by their method counts and active hours."""
    return cluster_clients(read_table(spark, snapshot, "device_hour_history"))

"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweir.llm.lookups import broadcast_if_small
from logweir.sources.scratch import checkpoint, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges (``left``, ``right``), map each connected ``node`` to a representative node, its ``component``.

    Each iteration assigns every node to the neighbour with the lowest hash, then contracts the graph to the edges
    between those groups. Even a long chain converges in O(log n) iterations. Neighbour selection is pre-aggregated,
    and all joins are between materialized tables, which lets Spark split partitions skewed by high-degree nodes.
    """
    edges = materialize(_normalize_edges(edges))
    contractions = []
    while not edges.isEmpty():
        groups = checkpoint(_choose_neighbours(edges, len(contractions)))
        contractions.append((groups, broadcast_if_small(groups)))
        for side in ("left", "right"):
            edges = (
                edges.join(contractions[-1][1].toDF(side, "group"), side)
                .drop(side)
                .withColumnRenamed("group", side)
            )
        # A checkpoint would retain Spark's size estimate, a product whose digit count multiplies every iteration.
        edges = materialize(_normalize_edges(edges))
    if not contractions:
        return edges.toDF("node", "component")
    assignments = contractions[0][0]
    for _, groups in contractions[1:]:
        joined = assignments.join(
            groups.toDF("component", "merged"), "component", "left"
        )
        assignments = joined.select(
            "node", F.coalesce("merged", "component").alias("component")
        )
    return assignments


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(
        F.least("left", "right").alias("left"),
        F.greatest("left", "right").alias("right"),
    )
    return ordered.filter(F.col("left") != F.col("right")).distinct()


def _choose_neighbours(edges: DataFrame, iteration: int) -> DataFrame:
    left_rank, right_rank = (
        F.xxhash64(F.lit(iteration), side) for side in ("left", "right")
    )
    candidates = edges.select(
        F.explode(F.array("left", "right")).alias("node"),
        F.when(left_rank <= right_rank, F.col("left"))
        .otherwise(F.col("right"))
        .alias("offer"),
        F.least(left_rank, right_rank).alias("rank"),
    )
    return candidates.groupBy("node").agg(F.min_by("offer", "rank").alias("component"))

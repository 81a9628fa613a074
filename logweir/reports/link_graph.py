"""Reports on the site's link graph, as inferred from referrers."""

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.functions.requests import extract_path, strip_characters
from logweir.operators.joins import prefilter_for_join
from logweir.operators.projection import with_computed
from logweir.reports.referrers import DEFAULT_HOST
from logweir.session import shuffle_partitions
from logweir.sources.scratch import (
    cached,
    checkpoint,
    checkpoint_and_count,
    materialize,
)
from logweir.sources.snapshot import read_table

HOME_PAGE = "/"
DAMPING = 0.85
ITERATIONS = 20
# A page with more links than this, such as a home page, is sharded across several tasks.
LINKS_PER_SHARD = 100_000

_ITERATIONS_PER_CHECKPOINT = 5
_LEVELS_PER_PRUNING = 4
# A single node that represents all paths without outgoing links.
_DANGLING_NODE_ID = -1


def extract_links(raw: DataFrame, host: str) -> DataFrame:
    """Return the distinct ``source`` and ``target`` paths of requests referred by another page of the site."""
    # Normalize the host like the referrers: the raw layer's cleanup also strips hyphens from host names.
    site_url = strip_characters(F.lit(f"https://{host}/"))
    referrer = F.col("referrer")
    request = F.col("request")
    internal = raw.filter(referrer.startswith(site_url) & request.startswith("/"))
    links = with_computed(
        internal,
        source=extract_path(F.substr(referrer, F.length(site_url))),
        target=extract_path(request),
    )
    return (
        links.filter(F.col("source") != F.col("target"))
        .select("source", "target")
        .distinct()
    )


def compute_path_degrees(links: DataFrame) -> DataFrame:
    """Return the in-degree (``in_links``) and out-degree (``out_links``) of every ``path`` in the graph."""
    endpoints = links.select(
        F.posexplode(F.array("source", "target")).alias("end", "path")
    )
    return endpoints.groupBy("path").agg(
        F.count_if(F.col("end") == 1).alias("in_links"),
        F.count_if(F.col("end") == 0).alias("out_links"),
    )


def page_rank(
    links: DataFrame,
    iterations: int = ITERATIONS,
    links_per_shard: int = LINKS_PER_SHARD,
) -> DataFrame:
    """Compute each path's PageRank ``score`` with a fixed number of iterations, starting from uniform scores.

    Most paths are dangling nodes such as images and scripts. They distribute their score uniformly, so only their
    sum matters until the last iteration (Ipsen and Selee, "PageRank computation, with special attention to dangling
    nodes", 2007). Earlier iterations run on a much smaller graph in which they are collapsed into a single node.
    """
    links = checkpoint(links)
    node_id = F.when(F.col("out_links") > 0, F.monotonically_increasing_id()).otherwise(
        _DANGLING_NODE_ID
    )
    paths = checkpoint(compute_path_degrees(links).withColumn("node", node_id))
    graph_stats = paths.agg(
        F.count("*"), F.count_if(F.col("out_links") > 0) + 1, F.sum("out_links")
    )
    path_count, node_count, link_count = graph_stats.first()
    if not path_count:
        return paths.drop("node").withColumn("score", F.lit(0.0))

    sources = paths.select(
        F.col("path").alias("source"),
        "node",
        (1 / F.nullifzero("out_links")).alias("share"),
    )
    weighted_links = checkpoint(
        links.join(sources, "source").select(
            "node", F.col("target").alias("path"), "share"
        )
    )
    edges = _build_transition_edges(weighted_links, paths, path_count)
    if node_count > links_per_shard:
        edges = _shard_edges(edges, links_per_shard)
    # Spark does not coalesce the partitions of cached data, so start a small graph with few partitions.
    num_partitions = min(
        link_count // links_per_shard + 1, shuffle_partitions(links.sparkSession)
    )
    scores = _run_power_iteration(edges, iterations - 1, num_partitions)

    dangling_node = scores.filter(F.col("node") == _DANGLING_NODE_ID).first()
    base_score = (1 - DAMPING + DAMPING * dangling_node.score) / path_count
    contributions = (
        weighted_links.join(scores, "node")
        .groupBy("path")
        .agg(F.sum(F.col("share") * F.col("score")).alias("received"))
    )
    score = base_score + DAMPING * F.coalesce("received", F.lit(0.0))
    return paths.join(contributions, "path", "left").select(
        "path", "in_links", "out_links", score.alias("score")
    )


def _build_transition_edges(
    weighted_links: DataFrame, paths: DataFrame, path_count: int
) -> DataFrame:
    """Return the transition probability (``share``) from each ``node`` to each ``next_node``."""
    targets = paths.select("path", F.col("node").alias("next_node"))
    dangling_edges = targets.withColumns(
        {"node": F.lit(_DANGLING_NODE_ID), "share": F.lit(1 / path_count)}
    )
    # The dangling node also distributes the teleport probability, so it needs a score even if no path is dangling.
    zero_weight_loops = dangling_edges.withColumns(
        {"next_node": F.lit(_DANGLING_NODE_ID), "share": F.lit(0.0)}
    )
    edges = (
        weighted_links.join(targets, "path")
        .unionByName(dangling_edges)
        .unionByName(zero_weight_loops)
    )
    return edges.groupBy("node", "next_node").agg(F.sum("share").alias("share"))


def _run_power_iteration(
    edges: DataFrame, iterations: int, num_partitions: int
) -> DataFrame:
    """Compute node scores. The edges are partitioned and sorted once, so each iteration shuffles only scores.

    The edge from the dangling node to a node is weighted by the fraction of all paths that the target represents.
    That weight is also the target's initial score and, scaled by ``1 - DAMPING``, its teleport term per iteration.
    """
    is_sharded = "shard" in edges.columns
    join_keys = ["node"]
    target_cols = [F.col("next_node").alias("node")]
    if is_sharded:
        join_keys = [*join_keys, "shard"]
        target_cols = [*target_cols, "shards"]
    is_dangling = F.col("node") == _DANGLING_NODE_ID
    contribution = F.col("share") * (
        DAMPING * F.col("score") + F.when(is_dangling, 1 - DAMPING).otherwise(0)
    )
    shard_ids = F.explode(F.sequence(F.lit(0), F.col("shards") - 1)).alias("shard")
    with cached(
        edges.repartition(num_partitions, *join_keys).sortWithinPartitions(*join_keys)
    ) as sorted_edges:
        scores = checkpoint(
            sorted_edges.filter(is_dangling).select(
                *target_cols, F.col("share").alias("score")
            )
        )
        for iteration in range(1, iterations + 1):
            source_scores = (
                scores.select("node", shard_ids, "score") if is_sharded else scores
            )
            scores = (
                sorted_edges.join(source_scores.hint("merge"), join_keys)
                .groupBy(*target_cols)
                .agg(F.sum(contribution).alias("score"))
            )
            if iteration % _ITERATIONS_PER_CHECKPOINT == 0 or iteration == iterations:
                scores = checkpoint(scores)
    return scores.select("node", "score")


def _shard_edges(edges: DataFrame, links_per_shard: int) -> DataFrame:
    """Salt each edge with a ``shard`` of its source node and add its target node's number of ``shards``."""
    # Spark splits a skewed join key only if neither side comes directly from an aggregation on that key.
    shard_counts = materialize(
        edges.groupBy("node").agg(
            F.ceil(F.count("*") / links_per_shard).alias("shards")
        )
    )
    return (
        edges.join(shard_counts, "node")
        .select(
            "node",
            F.pmod(F.xxhash64("next_node"), "shards").alias("shard"),
            "next_node",
            "share",
        )
        .join(shard_counts.withColumnRenamed("node", "next_node"), "next_node")
    )


def shortest_paths_from(links: DataFrame, start_path: str = HOME_PAGE) -> DataFrame:
    """Return each path's shortest distance from `start_path` and its predecessor; both are null if unreachable.

    Runs a breadth-first search with one step per level and no depth limit. Every few levels, links into visited
    paths are pruned, so that later levels process less data.
    """
    links = remaining_links = checkpoint(links)
    frontier = links.sparkSession.range(1, numPartitions=1).select(
        F.lit(start_path).alias("path"),
        F.lit(0).alias("depth"),
        F.lit(None).cast("string").alias("via_path"),
    )
    frontier_size = 1
    visited_batches = []
    recently_visited = frontier
    for depth in count(1):
        sources = frontier.select(F.col("path").alias("source"))
        frontier, frontier_size = checkpoint_and_count(
            prefilter_for_join(remaining_links, sources, ["source"], frontier_size)
            .join(sources, "source", "semi")
            .groupBy(F.col("target").alias("path"))
            .agg(F.lit(depth).alias("depth"), F.min("source").alias("via_path"))
            .join(recently_visited, "path", "anti")
        )
        if not frontier_size:
            break
        recently_visited = recently_visited.unionByName(frontier)
        if depth % _LEVELS_PER_PRUNING == 0:
            remaining_links = checkpoint(
                remaining_links.join(
                    recently_visited.select(F.col("path").alias("target")),
                    "target",
                    "anti",
                )
            )
            visited_batches.append(recently_visited)
            recently_visited = frontier.limit(0)
    return (
        compute_path_degrees(links)
        .select("path")
        .join(
            reduce(DataFrame.unionByName, visited_batches, recently_visited),
            "path",
            "left",
        )
    )


def page_rank_by_referrer(
    spark: SparkSession, snapshot: str, host: str = DEFAULT_HOST
) -> DataFrame:
    """Compute the PageRank of each path in the site's link graph."""
    return page_rank(
        extract_links(read_table(spark, snapshot, "raw_log_details"), host)
    )


def click_depth(
    spark: SparkSession, snapshot: str, host: str = DEFAULT_HOST
) -> DataFrame:
    """Compute the minimum number of observed links from the home page to each path."""
    return shortest_paths_from(
        extract_links(read_table(spark, snapshot, "raw_log_details"), host)
    )

"""Iterative graph algorithms, checkpointed to shared storage to survive executor loss."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    when,
    xxhash64,
)

from spinlog.operators.joins import fits_broadcast, lookup_join
from spinlog.sources.scratch import Save, materialize, working_tables

# Target shard size for a node's outgoing edges, so high-degree nodes are split across tasks.
LINKS_PER_SHARD = 100_000

ITERATIONS_PER_CHECKPOINT = 5

_DEAD_ENDS = -1


def connected_components(links: DataFrame, save: Save = materialize) -> DataFrame:
    """Map each non-root `node` of a two-column edge list to its `component` root (lowest node).

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). The iteration count is logarithmic in path length, and the edge
    count never grows. `save` checkpoints every iteration, including the final result.
    """
    endpoints = [
        greatest(*links.columns).alias("high"),
        least(*links.columns).alias("low"),
    ]
    links = save(links.select(endpoints).filter(col("high") != col("low")).distinct())
    while True:
        # Large star: link each node to the lowest neighbour of its lower neighbour.
        min_neighbours = _min_neighbours(links).withColumnRenamed("high", "low")
        links = lookup_join(
            links, min_neighbours, "low", "left", spread_by="high"
        ).select(
            "high",
            coalesce("lowest", "low").alias("low"),
            isnotnull("lowest").alias("moved"),
        )
        # Small star: link a node's other lower neighbours to its lowest one.
        needs_relink = col("low") != col("lowest")
        links = lookup_join(
            links, _min_neighbours(links), "high", spread_by="low"
        ).select(
            when(needs_relink, col("low")).otherwise(col("high")).alias("high"),
            col("lowest").alias("low"),
            (col("moved") | needs_relink).alias("moved"),
        )
        links = save(links.groupBy("high", "low").agg(bool_or("moved").alias("moved")))
        if links.filter("moved").isEmpty():
            return links.select(
                col("high").alias("node"), col("low").alias("component")
            )


def _min_neighbours(links: DataFrame) -> DataFrame:
    return links.groupBy("high").agg(F.min("low").alias("lowest"))


def pagerank(
    nodes: DataFrame, edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Add the PageRank `score` to each `node`, given edges with `source`, `target` and `weight`.

    Dangling nodes distribute their score across all nodes. To avoid a global sum per iteration,
    they are lumped into one virtual node that receives all their incoming contributions and links
    to every node (Ipsen and Selee, 2007). Each iteration then needs one join and one aggregation.
    """
    outgoing = edges.groupBy(col("source").alias("node")).agg(
        F.sum("weight").alias("out_weight"),
        ceil(count("*") / LINKS_PER_SHARD).alias("shards"),
    )
    indexed = nodes.join(outgoing, "node", "left").withColumn(
        "id", monotonically_increasing_id()
    )
    indexed = materialize(indexed)
    num_nodes = max(indexed.count(), 1)

    virtual_cols = {
        "id": lit(_DEAD_ENDS),
        "shards": lit(math.ceil(num_nodes / LINKS_PER_SHARD)),
    }
    dangling_nodes = indexed.filter(isnull("out_weight")).withColumns(virtual_cols)
    target_nodes = indexed.unionByName(dangling_nodes)

    sources = indexed.select(col("node").alias("source"), "id", "shards", "out_weight")
    graph_links = lookup_join(edges, sources, "source", spread_by="target").select(
        "id", "shards", "target", (col("weight") / col("out_weight")).alias("share")
    )
    virtual_links = indexed.withColumns(virtual_cols).select(
        "id", "shards", col("node").alias("target"), lit(1 / num_nodes).alias("share")
    )
    targets = target_nodes.select(
        col("node").alias("target"), col("id").alias("target_id")
    )
    links = lookup_join(
        graph_links.unionByName(virtual_links), targets, "target", spread_by="id"
    )
    shard = pmod(xxhash64("target"), col("shards")).alias("shard")
    links = materialize(links.select("id", shard, "target_id", "share"))

    uniform_scores = target_nodes.select(
        "id", "shards", lit(1 / num_nodes).alias("score")
    )
    scores = _propagate_scores(links, uniform_scores, iterations, damping)
    return indexed.join(scores, "id").select(*nodes.columns, "score")


def _propagate_scores(
    links: DataFrame, uniform_scores: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Run power iteration, where each link passes a `share` of an `id`'s score to `target_id`."""
    restart = uniform_scores.withColumn("score", (1 - damping) * col("score"))
    all_shards = explode(sequence(lit(0), col("shards") - 1)).alias("shard")
    damped_score = (damping * col("score") * col("share")).alias("score")
    if not fits_broadcast(links):
        # Partition and sort by the join key once, so each iteration only shuffles the scores.
        links = (
            links.repartition("id", "shard")
            .sortWithinPartitions("id", "shard")
            .persist()
        )
    try:
        with working_tables(links.sparkSession) as save:
            scores = _sum_contributions(uniform_scores)
            for iteration in range(iterations):
                if iteration and iteration % ITERATIONS_PER_CHECKPOINT == 0:
                    scores = save(scores)
                joined = links.join(
                    scores.select("id", all_shards, "score"), ["id", "shard"]
                )
                contribs = joined.select(col("target_id").alias("id"), damped_score)
                scores = _sum_contributions(
                    restart.unionByName(contribs, allowMissingColumns=True)
                )
            return materialize(scores)
    finally:
        links.unpersist()


def _sum_contributions(contributions: DataFrame) -> DataFrame:
    return contributions.groupBy("id").agg(
        F.max("shards").alias("shards"), F.sum("score").alias("score")
    )

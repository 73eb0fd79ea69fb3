"""Graph algorithms over edge lists with `source` and `target` columns.

Every step is a join and a partial aggregation, so no adjacency list is collected in a single task.
Each iteration is materialized to the shared scratch folder, which truncates lineage and lets the
job survive executor loss.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit

from starwright.functions.money import total
from starwright.operators.aggregates import sum_by, union_all
from starwright.operators.skew import skew_safe_join
from starwright.session import cached, materialize, new_scratch_path

_EDGES_PER_TASK = 2_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated `node` with its `component`, the smallest node it is connected to.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), which shorten long paths by a constant factor per iteration.
    """
    descending_edges = edges.where("source != target").select(
        greatest("source", "target").alias("node"),
        least("source", "target").alias("other"),
    )
    forest = materialize(descending_edges.distinct(), "components")
    while not _is_star_forest(forest):
        forest = materialize(_small_star(_large_star(forest)), "components")
    return _min_per_neighbourhood(_symmetrize_edges(forest)).withColumnRenamed(
        "smallest", "component"
    )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, other, other, node) AS (node, other)")


def _min_per_neighbourhood(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(least(F.min("other"), "node").alias("smallest"))


def _large_star(descending_edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_nodes = _min_per_neighbourhood(
        _symmetrize_edges(descending_edges)
    ).withColumnRenamed("node", "other")
    return skew_safe_join(descending_edges, min_nodes, "other", how="inner").selectExpr(
        "node", "smallest AS other"
    )


def _small_star(descending_edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    edges_with_min = skew_safe_join(
        descending_edges, _min_per_neighbourhood(descending_edges), "node", how="inner"
    )
    new_edges = edges_with_min.selectExpr(
        "if(other = smallest, node, other) AS node", "smallest AS other"
    )
    return new_edges.distinct()


def _is_star_forest(descending_edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has degree 1."""
    is_unconverged = (F.min("other") < col("node")) & (F.count("*") > 1)
    nodes = (
        _symmetrize_edges(descending_edges)
        .groupBy("node")
        .agg(is_unconverged.alias("is_tangled"))
    )
    return nodes.where("is_tangled").isEmpty()


def shortest_hops(edges: DataFrame, origins: DataFrame) -> DataFrame:
    """Run a breadth-first search from the single-column `origins`, with no depth limit.

    Returns each reachable `node`, its shortest distance in `hops`, and the smallest `origin` at
    that distance.
    """
    spark = edges.sparkSession
    edges = materialize(edges.where("source != target").distinct(), "links")
    scratch_path = new_scratch_path(spark, "hops")
    next_frontier = origins.toDF("node").distinct().withColumn("origin", col("node"))
    schema = next_frontier.schema
    for hops in count():
        next_frontier.write.parquet(f"{scratch_path}/hops={hops}")
        frontier = spark.read.schema(schema).parquet(f"{scratch_path}/hops={hops}")
        visited = spark.read.schema(f"{schema.toDDL()}, hops int").parquet(scratch_path)
        if frontier.isEmpty():
            break
        next_frontier = (
            skew_safe_join(
                edges,
                frontier.withColumnRenamed("node", "source"),
                "source",
                how="inner",
            )
            .groupBy(col("target").alias("node"))
            .agg(F.min("origin").alias("origin"))
            .join(visited, "node", "left_anti")
        )
    return visited.select("node", "hops", "origin")


def page_rank(
    edges: DataFrame, iterations: int, damping: float, links_per_lane: int = 100_000
) -> DataFrame:
    """Return each `node` with `in_links`, `out_links` and its PageRank `score` after `iterations`.

    Self-loops are dropped and edges are deduplicated. Dangling nodes (those with no outgoing edges)
    distribute their score evenly across all nodes, so the scores sum to 1.
    """
    edges = materialize(edges.where("source != target").distinct(), "links")
    endpoints = edges.selectExpr(
        "stack(2, source, 0, 1, target, 1, 0) AS (node, in_links, out_links)"
    )
    nodes = materialize(sum_by(endpoints, ["node"]), "nodes")
    node_count = max(nodes.count(), 1)

    # Partition the edges once for all iterations, salting high-degree sources by `lane`.
    salt_count_expr = f"ceil(out_links / {links_per_lane})"
    salted_edges = skew_safe_join(
        edges, nodes.selectExpr("node AS source", "out_links"), "source"
    ).selectExpr(
        "source", "target", f"pmod(xxhash64(target), {salt_count_expr}) + 1 AS lane"
    )
    zero_scores = nodes.withColumn("score", lit(0.0))
    scores = nodes.withColumn("score", lit(1 / node_count))
    parallelism = edges.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, edges.count() // _EDGES_PER_TASK)
    with cached(
        salted_edges.repartition(num_partitions, "source", "lane")
    ) as cached_edges:
        for _ in range(iterations):
            dangling_mass = scores.where("out_links = 0").agg(total("score")).first()[0]
            base_score = (1 - damping + damping * dangling_mass) / node_count
            per_edge_scores = scores.where("out_links > 0").selectExpr(
                "node AS source",
                f"explode(sequence(1, {salt_count_expr})) AS lane",
                "score / out_links AS score",
            )
            contributions = cached_edges.join(
                per_edge_scores, ["source", "lane"]
            ).selectExpr("target AS node", "score")
            summed_scores = sum_by(union_all([zero_scores, contributions]), ["node"])
            damped_scores = summed_scores.withColumn(
                "score", base_score + damping * col("score")
            )
            scores = materialize(damped_scores, "scores")
    return scores

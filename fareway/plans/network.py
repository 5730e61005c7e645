"""The zone-flow graph: PageRank, connected components and hop distances.

The graph comes from one partial aggregation of the trips: nodes are zone
ids, edges are (pickup id, dropoff id) pairs weighted by their trip count.
Its size is bounded by the zone list, not by the trip count, but the
iterations still run as DataFrame joins and aggregations on the cluster.
Lineage is cut with ``checkpoint()`` every few iterations (into the
session's checkpoint folder), so a long iteration neither re-plans an
ever-growing query nor recomputes from the trips after an executor loss.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareway.session import shared_dir
from fareway.sources.tables import green_trips, taxi_zones

CHECKPOINT_EVERY = 5


def _cut(df: DataFrame, step: int) -> DataFrame:
    return df.checkpoint(eager=True) if step % CHECKPOINT_EVERY == 0 else df


def nodes(trips: DataFrame) -> DataFrame:
    ids = trips.select(F.col("PULocationID").alias("id")).unionByName(
        trips.select(F.col("DOLocationID").alias("id")))
    return ids.where(F.col("id").isNotNull()).distinct()


def weighted_edges(trips: DataFrame) -> DataFrame:
    """Directed edges ``src -> dst`` with ``w`` = rows, both ids non-NULL, self-loops kept."""
    rows = trips.where(F.col("PULocationID").isNotNull() & F.col("DOLocationID").isNotNull())
    return rows.groupBy(F.col("PULocationID").alias("src"), F.col("DOLocationID").alias("dst")).agg(
        F.count(F.lit(1)).alias("w"))


def pagerank(trips: DataFrame, damping: float = 0.85, tol: float = 1e-10,
             check_every: int = 10) -> DataFrame:
    """Stationary distribution of the damped random walk over weighted trip flows.

    A node without out-edges jumps uniformly; the result sums to 1. The mass
    held by such nodes is ``1 - (mass that flowed along edges)``, so each
    iteration is one join and one aggregation with no action; convergence
    (largest change below ``tol``) is checked when lineage is cut.
    """
    shared_dir(trips.sparkSession)  # checkpoints go to the session's shared folder
    spark = trips.sparkSession
    vertex = nodes(trips).checkpoint(eager=True)
    n = vertex.count()
    if n == 0:
        return spark.createDataFrame([], "LocationID bigint, rank double")
    edges = weighted_edges(trips)
    out_w = edges.groupBy("src").agg(F.sum("w").alias("out_w"))
    links = edges.join(out_w, "src").select(
        "src", "dst", (F.col("w") / F.col("out_w")).alias("p")).checkpoint(eager=True)
    ranks = vertex.select("id", F.lit(1.0 / n).alias("rank"))
    last = ranks
    everyone = Window.partitionBy()  # one row per zone id: a small window
    for step in count(1):
        flow = (links.join(ranks.withColumnRenamed("id", "src"), "src")
                     .groupBy(F.col("dst").alias("id")).agg(F.sum(F.col("rank") * F.col("p")).alias("flow")))
        inflow = vertex.join(flow, "id", "left").select("id", F.coalesce("flow", F.lit(0.0)).alias("flow"))
        dangling = F.lit(1.0) - F.sum("flow").over(everyone)
        ranks = inflow.select("id", (F.lit((1 - damping) / n)
                                     + F.lit(damping) * (F.col("flow") + dangling / n)).alias("rank"))
        if step % check_every == 0:
            ranks = ranks.checkpoint(eager=True)
            delta = ranks.join(last.withColumnRenamed("rank", "old"), "id").agg(
                F.max(F.abs(F.col("rank") - F.col("old")))).first()[0]
            last = ranks
            if delta is not None and delta < tol:
                break
    return ranks.select(F.col("id").alias("LocationID"), "rank")


def zone_flow_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    """PageRank of zone ids over the graph of green trip flows."""
    return pagerank(green_trips(spark, folder))


def components(trips: DataFrame, min_trips: int = 1) -> DataFrame:
    """Connected components of the undirected zone graph; each labelled by its smallest id.

    Label propagation: every node repeatedly takes the smallest label among
    itself and its neighbours until no label changes.
    """
    shared_dir(trips.sparkSession)  # checkpoints go to the session's shared folder
    pairs = weighted_edges(trips)
    undirected = (pairs.select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"), "w")
                       .groupBy("a", "b").agg(F.sum("w").alias("w"))
                       .where((F.col("w") >= min_trips) & (F.col("a") != F.col("b"))))
    links = undirected.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        undirected.select(F.col("b").alias("u"), F.col("a").alias("v"))).checkpoint(eager=True)
    labels = nodes(trips).select("id", F.col("id").alias("label")).checkpoint(eager=True)
    for step in count(1):
        offered = (links.join(labels.withColumnRenamed("id", "v"), "v")
                        .groupBy(F.col("u").alias("id")).agg(F.min("label").alias("offer")))
        new = (labels.join(offered, "id", "left")
                     .select("id", F.least("label", F.coalesce("offer", F.col("label"))).alias("label")))
        new = _cut(new, step)
        changed = new.join(labels.withColumnRenamed("label", "old"), "id").where(
            F.col("label") != F.col("old")).count()
        labels = new
        if changed == 0:
            break
    return labels.select(F.col("id").alias("LocationID"), F.col("label").alias("component"))


def zone_flow_components(spark: SparkSession, folder: str) -> DataFrame:
    """Connected components of zone ids linked by green trips in either direction."""
    return components(green_trips(spark, folder))


def hops_from(trips: DataFrame, zones: DataFrame, start_zone: str = "East Harlem North") -> DataFrame:
    """Fewest trip hops from any zone id named ``start_zone`` to every reachable id (BFS)."""
    shared_dir(trips.sparkSession)  # checkpoints go to the session's shared folder
    edges = (trips.where(F.col("PULocationID").isNotNull() & F.col("DOLocationID").isNotNull())
                  .select(F.col("PULocationID").alias("src"), F.col("DOLocationID").alias("dst"))
                  .distinct().checkpoint(eager=True))
    starts = zones.where(F.col("Zone") == F.lit(start_zone)).select(F.col("LocationID").alias("id")).distinct()
    reached = starts.select("id", F.lit(0).alias("hops")).checkpoint(eager=True)
    frontier = reached
    for step in count(1):
        nxt = (edges.join(frontier.select(F.col("id").alias("src")), "src")
                    .select(F.col("dst").alias("id")).distinct()
                    .join(reached.select("id"), "id", "left_anti")
                    .select("id", F.lit(step).alias("hops")))
        nxt = nxt.checkpoint(eager=True)
        if nxt.isEmpty():
            break
        reached = _cut(reached.unionByName(nxt), step)
        frontier = nxt
    return reached.select(F.col("id").alias("LocationID"), F.col("hops").cast("int").alias("hops"))


def zone_reachability_hops(spark: SparkSession, folder: str) -> DataFrame:
    """Fewest trip hops from East Harlem North to every zone reachable through green trips."""
    return hops_from(green_trips(spark, folder), taxi_zones(spark, folder))

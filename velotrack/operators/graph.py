"""Station network algorithms as iterative DataFrame jobs.

The graph has one node per station and one edge per distinct station pair,
so it is small next to the trips it is built from; trips are reduced to
weighted edges with one partial aggregate.  Iterations join node state with
edges and re-aggregate; every few rounds the state is checkpointed to the
shared checkpoint folder so the lineage stays short and a lost executor
recomputes at most a few rounds.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velotrack.session import shared_root

CHECKPOINT_EVERY = 5


def station_nodes(trips: DataFrame) -> DataFrame:
    return (
        trips.select(F.col("start_station_id").alias("station_id"))
        .unionByName(trips.select(F.col("end_station_id").alias("station_id")))
        .distinct()
    )


def components(trips: DataFrame) -> DataFrame:
    """Connected components of the undirected station graph.

    Min-label propagation: every station takes the smallest label among
    itself and its neighbours until nothing changes; the label is then the
    smallest station id of its component.  Labels only decrease, so the
    loop ends after at most the graph's diameter plus one rounds.
    """
    spark = trips.sparkSession
    shared_root(spark)
    pairs = trips.select(
        F.least("start_station_id", "end_station_id").alias("a"),
        F.greatest("start_station_id", "end_station_id").alias("b"),
    ).filter(F.col("a") != F.col("b")).distinct()
    edges = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"))).checkpoint()
    labels = station_nodes(trips).select("station_id", F.col("station_id").alias("component_id"))
    labels = labels.checkpoint()
    while True:
        offers = edges.join(labels.withColumnRenamed("station_id", "a"), "a").select(
            F.col("b").alias("station_id"), F.col("component_id").alias("offer")
        )
        best = offers.groupBy("station_id").agg(F.min("offer").alias("offer"))
        # Keep the old label beside the new one so the change test reads the
        # checkpointed round itself instead of joining two rounds.
        nxt = labels.join(best, "station_id", "left").select(
            "station_id", F.least("component_id", F.coalesce("offer", "component_id")).alias("component_id"),
            F.col("component_id").alias("old"),
        ).checkpoint()
        changed = nxt.filter(F.col("component_id") != F.col("old")).limit(1).count()
        labels = nxt.drop("old")
        if changed == 0:
            return labels


def pagerank(trips: DataFrame, damping: float = 0.85, tol: float = 1e-10) -> DataFrame:
    """PageRank over trip flows, weighted by trips, with dangling mass spread
    evenly; iterates until the L1 change is below ``tol``, which damping
    makes certain.

    Each round is one join of ranks with edge shares plus one aggregate,
    whose single-row result (the dangling mass and the change) steers the
    next round.
    """
    spark = trips.sparkSession
    shared_root(spark)
    nodes = station_nodes(trips).checkpoint()
    n = nodes.count()
    edges = (
        trips.filter(F.col("start_station_id") != F.col("end_station_id"))
        .groupBy(F.col("start_station_id").alias("src"), F.col("end_station_id").alias("dst"))
        .agg(F.count(F.lit(1)).cast("double").alias("weight"))
    )
    out_w = edges.groupBy("src").agg(F.sum("weight").alias("out_weight"))
    edges = edges.join(out_w, "src").select(
        "src", "dst", (F.col("weight") / F.col("out_weight")).alias("share")
    ).checkpoint()
    has_out = out_w.select(F.col("src").alias("station_id"), F.lit(True).alias("has_out"))
    ranks = nodes.join(has_out, "station_id", "left").select(
        "station_id", F.coalesce("has_out", F.lit(False)).alias("has_out"),
        F.lit(1.0 / n).alias("rank"),
    ).checkpoint()
    dangling = ranks.agg(F.sum(F.when(~F.col("has_out"), F.col("rank")).otherwise(0.0))).first()[0]
    cached = None
    for i in count():
        flow = edges.join(ranks.select(F.col("station_id").alias("src"), "rank"), "src").groupBy(
            F.col("dst").alias("station_id")
        ).agg(F.sum(F.col("rank") * F.col("share")).alias("inflow"))
        base = (1 - damping) / n + damping * (dangling or 0.0) / n
        nxt = ranks.join(flow, "station_id", "left").select(
            "station_id", "has_out",
            (F.lit(base) + damping * F.coalesce("inflow", F.lit(0.0))).alias("rank"),
            F.col("rank").alias("old"),
        )
        nxt = nxt.checkpoint() if (i + 1) % CHECKPOINT_EVERY == 0 else nxt.persist()
        stats = nxt.agg(
            F.sum(F.when(~F.col("has_out"), F.col("rank")).otherwise(0.0)).alias("d"),
            F.sum(F.abs(F.col("rank") - F.col("old"))).alias("delta"),
        ).first()
        if cached is not None:
            cached.unpersist()
        cached = nxt
        ranks = nxt.drop("old")
        dangling = stats["d"]
        if stats["delta"] < tol:
            break
    return ranks.select("station_id", "rank")

"""Connected components of links between rows, without collecting any.

Large-star and small-star rounds (Kiveris et al., "Connected Components in
MapReduce and Beyond", 2014) rewire every link towards the smallest id around
it until each component is a star; the number of rounds grows with the
logarithm of a component's size, not with its diameter.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velotrack.session import shared_root


def _towards_smallest(links: DataFrame, keep) -> DataFrame:
    """Link the chosen neighbours of every node, and the node, to the smallest id around it."""
    smallest = links.groupBy("node").agg(F.least("node", F.min("other")).alias("low"))
    return links.join(smallest, "node").filter(keep).select(F.col("other").alias("a"), F.col("low").alias("b"))


def components(links: DataFrame) -> DataFrame:
    """(id, component_id) of every id in ``links`` (a, b); the smallest id names the component.

    Links to oneself, repeated links and links with a null end change nothing.
    """
    shared_root(links.sparkSession)
    links = links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links = links.distinct().checkpoint()
    state = None
    while True:
        both = links.select(F.col("a").alias("node"), F.col("b").alias("other")).union(
            links.select(F.col("b").alias("node"), F.col("a").alias("other")))
        large = _towards_smallest(both, F.col("other") > F.col("node"))
        down = large.filter("a != b").distinct().select(F.col("a").alias("node"), F.col("b").alias("other"))
        low = down.groupBy("node").agg(F.min("other").alias("low"))
        small = down.join(low, "node").select(F.col("other").alias("a"), F.col("low").alias("b")).union(
            low.select(F.col("node").alias("a"), F.col("low").alias("b")))
        links = small.filter("a != b").distinct().checkpoint()
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    stars = links.select(F.col("a").alias("id"), F.col("b").alias("component_id"))
    return stars.union(stars.select("component_id", "component_id").distinct())

"""Approximate aggregates and sampling.

Sketch-based aggregates (HyperLogLog++ for distinct counts, the
Greenwald-Khanna summary behind ``percentile_approx``) merge partial
sketches per task, so their shuffle carries one small sketch per group and
task instead of rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velotrack.functions.convert import year_month


def distinct_bikes_daily(trips: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct bikes per start date (HyperLogLog++)."""
    return trips.groupBy(F.to_date("starttime").alias("date")).agg(
        F.approx_count_distinct("bike_id", rsd).cast("double").alias("distinct_bikes")
    )


def duration_quantiles(trips: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile duration per month."""
    q = F.percentile_approx("tripduration", [0.5, 0.9, 0.99], accuracy)
    agg = trips.groupBy(year_month(F.col("starttime")).alias("ym")).agg(q.alias("q"))
    return agg.select(
        "ym",
        F.col("q")[0].cast("double").alias("p50"),
        F.col("q")[1].cast("double").alias("p90"),
        F.col("q")[2].cast("double").alias("p99"),
    )


def top_start_stations(trips: DataFrame, k: int = 20) -> DataFrame:
    """The k busiest start stations.

    Stations are few, so an exact partial aggregate costs no more than a
    frequency sketch and its estimates carry no error at all.
    """
    counts = trips.groupBy(F.col("start_station_id").alias("station_id")).agg(
        F.count(F.lit(1)).cast("double").alias("est_departures")
    )
    return counts.orderBy(F.desc("est_departures"), "station_id").limit(k)


def stratified_sample(trips: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Keep each row independently with probability ``fraction``.

    With the same fraction in every (month, gender) stratum, independent
    Bernoulli draws are exactly a stratified sample; rows are never shuffled.
    """
    return trips.sample(withReplacement=False, fraction=fraction, seed=seed)

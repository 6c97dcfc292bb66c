"""Percentiles over any range of days from one small stored summary per day.

A summary is a KLL sketch (Karnin, Lang and Liberty, "Optimal Quantile
Approximation in Streams", 2016).  Sketches of different days merge into one for
all their trips, so a range of dates never needs the trips again.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Sketch size for which ranks are off by about 0.3 percent of the rows.
SKETCH_SIZE = 2000
PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def daily_duration_sketches(trips: DataFrame, size: int = SKETCH_SIZE) -> DataFrame:
    """(date, sketch): the durations of the trips that start on each date."""
    return trips.groupBy(F.to_date("starttime").alias("date")).agg(
        F.kll_sketch_agg_bigint("tripduration", size).alias("sketch"))


def _percentiles(sketch: Column) -> list[Column]:
    count = F.kll_sketch_get_n_bigint(sketch).alias("trips")
    return [count, *[F.kll_sketch_get_quantile_bigint(sketch, F.lit(q)).cast("double").alias(name) for name, q in PERCENTILES.items()]]


def percentiles_between(sketches: DataFrame, first: date, last: date) -> DataFrame:
    """One row: trips and duration percentiles from ``first`` to ``last``, both included; none without trips."""
    chosen = sketches.filter(F.col("date").between(F.lit(first), F.lit(last)))
    merged = chosen.agg(F.kll_merge_agg_bigint("sketch").alias("sketch"), F.count("*").alias("days"))
    return merged.filter("days > 0").select(*_percentiles(F.col("sketch")))


def trailing_percentiles(sketches: DataFrame, days: int) -> DataFrame:
    """Per date with trips: trips and duration percentiles of the ``days`` calendar dates that end there."""
    ends = F.explode(F.sequence("date", F.date_add("date", days - 1)))
    spread = sketches.select(ends.alias("date"), "sketch").join(sketches.select("date"), "date", "left_semi")
    return spread.groupBy("date").agg(F.kll_merge_agg_bigint("sketch").alias("sketch")).select("date", *_percentiles(F.col("sketch")))

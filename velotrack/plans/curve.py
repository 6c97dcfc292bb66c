"""A layout of the trip table that skips files for station filters and for time filters alike.

A table sorted by time has to open every file for one station, and one sorted
by station every file for one day.  Here rows follow a Z-order curve through
both: a file holds few stations and a short time, so its Parquet statistics
rule it out for most filters on either.
"""

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 8
# Cells on each axis hold about equal numbers of trips; one more takes the nulls.
CELLS = (1 << BITS) - 1


def interleaved(a: Column, b: Column) -> Column:
    """Place on the curve of cell (a, b): the bits of both in turn."""
    place = F.lit(0)
    for bit in range(BITS):
        place = place + F.getbit(a, F.lit(bit)) * (2 << 2 * bit) + F.getbit(b, F.lit(bit)) * (1 << 2 * bit)
    return place


def with_curve(trips: DataFrame) -> DataFrame:
    """Add ``curve``, the place of a trip's start station and start hour on the curve."""
    hours = F.unix_date(F.to_date("starttime")) * 24 + F.hour("starttime")
    placed = trips.withColumn("_station", F.col("start_station_id").cast("double")).withColumn("_hour", hours.cast("double"))
    shares = [i / CELLS for i in range(1, CELLS)]
    bounds = placed.approxQuantile(["_station", "_hour"], shares, 1 / (4 * CELLS))
    splits = [[-float("inf"), *(sorted(set(found)) or [0.0]), float("inf")] for found in bounds]
    cells = Bucketizer(splitsArray=splits, inputCols=["_station", "_hour"], outputCols=["_x", "_y"], handleInvalid="keep")
    place = interleaved(F.col("_x").cast("int"), F.col("_y").cast("int"))
    return cells.transform(placed).withColumn("curve", place).drop("_station", "_hour", "_x", "_y")


def write_curve_clustered(trips: DataFrame, path: str, files: int | None = None) -> None:
    """Store trips along the curve, in ``files`` files or as many as Spark finds fit.

    The start time also splits them, so one busy station and hour may fill several files.
    """
    order = [F.col("curve"), F.col("starttime")]
    placed = with_curve(trips)
    dealt = placed.repartitionByRange(files, *order) if files else placed.repartitionByRange(*order)
    dealt.sortWithinPartitions(*order).drop("curve").write.parquet(path)

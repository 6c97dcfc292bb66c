"""Layouts of the stored trip table, checked on the files themselves."""

import glob
from collections import Counter
from datetime import datetime, timedelta

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from velotrack.plans import curve
from velotrack.sources.tables import read_trips


def file_ranges(path, column):
    """Smallest and largest value of a column in every file."""
    for name in glob.glob(f"{path}/**/*.parquet", recursive=True):
        values = [v for v in pq.ParquetFile(name).read([column]).column(column).to_pylist() if v is not None]
        if values:
            yield min(values), max(values)


def opened(path, column, value):
    """Share of the files that a filter for one value has to open."""
    ranges = list(file_ranges(path, column))
    return sum(low <= value <= high for low, high in ranges) / len(ranges)


def many_trips(spark):
    """Made-up trips over a year, a third of them from one station."""
    i = F.col("id")
    station = F.when(i % 3 == 0, 500).otherwise(F.pmod(F.xxhash64("id"), F.lit(1000)))
    minutes = F.pmod(F.xxhash64("id", F.lit(1)), F.lit(365 * 1440)).cast("int")
    start = F.expr("timestamp_ntz'2024-01-01 00:00:00'")
    return spark.range(40_000).select(
        "id", station.cast("int").alias("start_station_id"),
        (start + F.make_dt_interval(mins=minutes)).alias("starttime"))


def test_curve_layout_skips_files_for_stations_and_for_times(spark, tmp_path):
    trips = many_trips(spark)
    odd = spark.createDataFrame([(-1, None, None), (-2, 7, None), (-2, 7, None)], trips.schema)
    path = str(tmp_path / "curve")
    curve.write_curve_clustered(trips.union(odd), path, files=64)
    assert Counter(spark.read.parquet(path).collect()) == Counter(trips.union(odd).collect())
    sizes = [pq.ParquetFile(f).metadata.num_rows for f in glob.glob(f"{path}/*.parquet")]
    assert len(sizes) > 50 and max(sizes) < 3 * 40_000 / 64
    stations = [opened(path, "start_station_id", s) for s in range(10, 1000, 90)]
    days = [opened(path, "starttime", datetime(2024, 1, 5) + timedelta(days=30 * m)) for m in range(12)]
    assert sum(stations) / len(stations) < 0.35 and sum(days) / len(days) < 0.35


def test_curve_layout_of_an_empty_table(spark, tmp_path):
    curve.write_curve_clustered(many_trips(spark).limit(0), str(tmp_path / "none"))
    assert spark.read.parquet(str(tmp_path / "none")).count() == 0

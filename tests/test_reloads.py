"""Odd exports: damaged, empty, corrected; long fields; streams over files and folders."""

import datetime as dt
import tempfile

import pytest
from bucket import export, row
from pyspark.sql import functions as F

from velotrack import jobs
from velotrack.functions.convert import parse_time
from velotrack.functions.csvfields import split_csv_line, strip_one_cr
from velotrack.streaming.trips import hour_start

JUNE = dt.datetime(2024, 6, 1)
FEB, MAR = "area-x/202402-tripfeed.csv.zip", "area-x/202403-tripfeed.csv.zip"


def damaged() -> bytes:
    """A made-up export whose compressed bytes were overwritten in the middle."""
    data = bytearray(export("202402", [row(i, "2024-02-01 10:00:00.1", "2024-02-01 10:01:40.1", i) for i in range(99)]))
    data[80:140] = b"\xff" * 60
    return bytes(data)


def test_long_quoted_fields_and_carriage_returns(spark):
    long = "x" * 50_000 + '""' + "y" * 50_000
    lines = [f'a,"{long}",c', '"' + "z" * 100_000 + ",b", '"a","b"\r\r', "\r\r"]
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i int, line string")
    got = [r[0] for r in df.orderBy("i").select(split_csv_line(strip_one_cr(F.col("line")))).collect()]
    assert got == [["a", long.replace('""', '"'), "c"], ["z" * 100_000 + ",b"], ["a", "b\r"], ["\r"]]
    times = spark.createDataFrame([("2024-01-01 10:00:00.1\r",), ("2024-01-01 10:00:00.1",)], "t string")
    assert [r[0] for r in times.select(parse_time(F.col("t"))).collect()] == [None, dt.datetime(2024, 1, 1, 10)]


def test_hours_stay_apart_where_clocks_are_put_forward(spark):
    assert spark.conf.get("spark.sql.session.timeZone") == "America/New_York"
    df = spark.sql("select timestamp_ntz'2024-03-10 02:30:00' t")
    assert df.select(hour_start(F.col("t"))).first()[0] == dt.datetime(2024, 3, 10, 2)


def test_streams_read_files_and_folders_and_go_on_from_their_checkpoint(spark, data_dir):
    folder, root = tempfile.mkdtemp(prefix="tables-"), tempfile.mkdtemp(prefix="stream-")
    trips = spark.read.parquet(f"{data_dir}/sf0.001/trips.parquet")
    trips.repartition(3).write.parquet(f"{folder}/trips.parquet")
    wanted = sorted(map(tuple, jobs.daily_trip_count(spark, f"{data_dir}/sf0.001").collect()))
    assert sorted(map(tuple, jobs.streaming_daily_counts(spark, f"{data_dir}/sf0.001").collect())) == wanted
    assert sorted(map(tuple, jobs.streaming_daily_counts(spark, folder, root).collect())) == wanted
    trips.limit(10).write.mode("append").parquet(f"{folder}/trips.parquet")
    again = jobs.streaming_daily_counts(spark, folder, root)
    assert again.agg(F.sum("trip_on_days")).first()[0] == trips.count() + 10


def test_lasting_warehouse_loads_only_what_is_new(spark, data_dir):
    root = f"{tempfile.mkdtemp(prefix='root-')}/wh"
    first = jobs.monthly_backfill(spark, f"{data_dir}/sf0.001", root=root).count()
    loads = spark.read.parquet(f"{root}/loads").count()
    assert jobs.monthly_backfill(spark, f"{data_dir}/sf0.001", root=root).count() == first
    assert spark.read.parquet(f"{root}/loads").count() == loads > 0

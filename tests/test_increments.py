"""Reports kept current from stored parts: shares per export, sketches per day, alerts per batch, value counts per file."""

import datetime as dt
import random
import tempfile

from bucket import export, row
from pyspark.sql import functions as F
from pyspark.sql import types as T

from velotrack import jobs
from velotrack.operators import drift, reports, rollups
from velotrack.schema import TRIP_SCHEMA
from velotrack.streaming import arrivals

FEB = "area-x/202402-tripfeed.csv.zip"
EARLY, LATE = dt.datetime(2024, 6, 1), dt.datetime(2100, 1, 1)


def trip(day: str, bike: int, seconds: int = 100) -> str:
    return row(seconds, f"{day} 10:00:00.1", f"{day} 10:01:40.1", bike)


def test_sketches_answer_any_range_of_dates(spark, data_dir):
    trips = spark.read.parquet(f"{data_dir}/sf0.01/trips.parquet")
    durations = {}
    for r in trips.select(F.to_date("starttime").alias("date"), "tripduration").collect():
        durations.setdefault(r.date, []).append(r.tripduration)

    def check(r, values):
        values.sort()
        assert r.trips == len(values)
        for name, q in rollups.PERCENTILES.items():
            low, high = (values[max(0, min(len(values), -int(-max(0, min(1, x)) * len(values) // 1)) - 1)] for x in (q - 0.01, q + 0.01))
            assert low <= r[name] <= high

    for days in (1, 28):
        found = jobs.duration_sketch_rollup(spark, f"{data_dir}/sf0.01", days).collect()
        assert {r.date for r in found} == set(durations)
        for r in found:
            check(r, [v for back in range(days) for v in durations.get(r.date - dt.timedelta(back), [])])
    first, last = dt.date(2023, 9, 5), dt.date(2024, 2, 11)
    sketches = rollups.daily_duration_sketches(trips)
    check(rollups.percentiles_between(sketches, first, last).first(), [v for d, vs in durations.items() if first <= d <= last for v in vs])
    assert rollups.percentiles_between(sketches, dt.date(1990, 1, 1), dt.date(1990, 2, 1)).collect() == []


def test_alerts_do_not_depend_on_batches_or_restarts(spark):
    # Made-up uploads: February is late, April and June never come, July is not due yet, area-y begins in May.
    uploads = [("area-x/202401", "2024-02-07"), ("area-x/202402", "2024-03-09"), ("area-x/202403", "2024-04-08"),
               ("area-x/202405", "2024-06-01"), ("area-y/202405", "2024-06-02"), ("area-y/202406", "2024-07-01"),
               ("area-x/JC-202404", "2024-05-01"), ("area-x/202313", "2024-05-01")]
    rows = [(f"{name}-tripfeed.csv.zip", 1, dt.datetime.fromisoformat(day), "", bytearray()) for name, day in uploads]
    rows.append(("index.html", 1, dt.datetime(2024, 7, 8), "", bytearray()))
    random.Random(2).shuffle(rows)
    folder, root = tempfile.mkdtemp(prefix="uploads-"), tempfile.mkdtemp(prefix="alerts-")
    schema = "key string, size long, last_modified timestamp_ntz, etag string, content binary"
    for part in (rows[:4], rows[4:5], rows[5:]):
        spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(f"{folder}/archives.parquet")
        found = jobs.missing_export_alerts(spark, folder, root=root, max_files=1)
    expected = [("area-x", 202402, dt.datetime(2024, 3, 8), dt.datetime(2024, 3, 9)), ("area-x", 202404, dt.datetime(2024, 5, 8), None),
                ("area-x", 202406, dt.datetime(2024, 7, 8), None)]
    assert sorted(tuple(r)[1:] for r in found.collect()) == expected
    changes = spark.read.parquet(f"{root}/alerts").count()
    assert jobs.missing_export_alerts(spark, folder, root=root).count() == 3
    assert spark.read.parquet(f"{root}/alerts").count() == changes
    assert arrivals.current_alerts(spark, f"{root}/nothing").count() == 0


def test_drift_is_the_greatest_distance_between_shares(spark, data_dir):
    trips = spark.read.parquet(f"{data_dir}/sf0.001/trips.parquet").limit(300).collect()
    files = {("a/1.zip", "202401-tripfeed.csv"): trips[:90], ("a/2.zip", "202401-tripfeed.csv"): trips[90:130],
             ("a/3.zip", "202403-tripfeed.csv"): trips[130:200], ("b/1.zip", "202402-tripfeed.csv"): trips[200:]}
    rows = [(*name, *r[:15]) for name, found in files.items() for r in found]
    table = spark.createDataFrame(rows, T.StructType([*T.StructType.fromDDL("key string, member string").fields, *TRIP_SCHEMA.fields]))
    found = drift.column_drift(drift.value_counts(table)).collect()
    assert {(r.key, r.previous_key) for r in found} == {("a/3.zip", "a/2.zip")} and len(found) == 15
    for r in found:
        now, before = ([v.time() if isinstance(v := t[r.column_name], dt.datetime) else v for t in files[key, member]]
                       for key, member in ((r.key, r.member), (r.previous_key, r.previous_member)))
        apart = max(abs(sum(x <= v for x in now) / len(now) - sum(x <= v for x in before) / len(before)) for v in now + before)
        assert abs(r.drift - apart) < 1e-9

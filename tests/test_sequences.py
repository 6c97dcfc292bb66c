"""Per-bike sequences against a plain Python scan, with a hot bike."""

import datetime as dt
import random

import pandas as pd
import pytest

from velotrack.operators import sequences
from velotrack.schema import TRIP_COLUMNS, TRIP_SCHEMA


def made_up_trips(n=3000, seed=5):
    """Trips where one bike holds most rows, plus repeats, overlaps and
    stops before starts."""
    rnd = random.Random(seed)
    base = dt.datetime(2024, 1, 1)
    rows = []
    for i in range(n):
        bike = 7 if rnd.random() < 0.6 else rnd.randint(1, 20)
        start = base + dt.timedelta(minutes=rnd.randint(0, 60 * 24 * 20))
        dur = rnd.choice([0, 60, 300, 900, 3600, -1200])
        stop = start + dt.timedelta(seconds=dur)
        sid, eid = rnd.randint(1, 6), rnd.randint(1, 6)
        rows.append((abs(dur), start, stop, sid, "S", 40.0, -74.0, eid, "E", 40.1, -74.1, bike,
                     "Subscriber", "1980", 1))
    rows += rows[:50]
    return rows


@pytest.fixture()
def many_partitions(spark):
    old = {k: spark.conf.get(k) for k in ["spark.sql.shuffle.partitions",
                                          "spark.sql.adaptive.coalescePartitions.enabled"]}
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    for k, v in old.items():
        spark.conf.set(k, v)


def brute_gaps(rows):
    df = pd.DataFrame(list(set(rows)), columns=TRIP_COLUMNS)
    df = df.sort_values(["bike_id", *sequences.GAP_ORDER])
    out = []
    for _, g in df.groupby("bike_id"):
        prev = None
        for r in g.itertuples():
            if prev is not None and r.start_station_id != prev.end_station_id:
                out.append((r.bike_id, prev.end_station_id, r.start_station_id,
                            prev.stoptime.to_pydatetime(), r.starttime.to_pydatetime()))
            prev = r
    return sorted(out)


def brute_sessions(rows):
    df = pd.DataFrame(list(set(rows)), columns=TRIP_COLUMNS).sort_values(["bike_id", "starttime"])
    out = []
    for bike, g in df.groupby("bike_id"):
        cur = None
        for r in g.itertuples():
            if cur is None or r.starttime > cur[2] + pd.Timedelta(minutes=30):
                if cur:
                    out.append(tuple(cur))
                cur = [bike, r.starttime, r.stoptime, 1]
            else:
                cur[2] = max(cur[2], r.stoptime)
                cur[3] += 1
        out.append(tuple(cur))
    return sorted((b, s.to_pydatetime(), e.to_pydatetime(), n) for b, s, e, n in out)


def test_relocation_gaps_match_scan(spark, many_partitions):
    rows = made_up_trips()
    got = sorted(tuple(r) for r in sequences.relocation_gaps(spark.createDataFrame(rows, TRIP_SCHEMA)).collect())
    assert got == brute_gaps(rows)


def test_sessions_match_scan(spark, many_partitions):
    rows = made_up_trips()
    got = sorted(tuple(r) for r in sequences.usage_sessions(spark.createDataFrame(rows, TRIP_SCHEMA)).collect())
    assert got == brute_sessions(rows)


def test_one_session_across_all_partitions(spark, many_partitions):
    """A bike ridden every five minutes for days is one session that crosses
    every partition boundary; a second bike has a session break per day."""
    base = dt.datetime(2024, 3, 1)
    rows = []
    for i in range(2000):
        start = base + dt.timedelta(minutes=5 * i)
        rows.append((120, start, start + dt.timedelta(seconds=120), 1, "S", 40.0, -74.0, 2, "E",
                     40.1, -74.1, 9, "Subscriber", "1990", 2))
    for day in range(5):
        start = base + dt.timedelta(days=day, hours=3)
        rows.append((60, start, start + dt.timedelta(seconds=60), 3, "S", 40.0, -74.0, 4, "E",
                     40.1, -74.1, 10, "Customer", "2000", 0))
    got = sorted(tuple(r) for r in sequences.usage_sessions(spark.createDataFrame(rows, TRIP_SCHEMA)).collect())
    assert got == brute_sessions(rows)
    assert [r[3] for r in got if r[0] == 9] == [2000]

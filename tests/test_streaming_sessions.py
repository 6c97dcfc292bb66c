"""Streaming usage sessions against a plain Python scan, with late trips."""

import datetime as dt
import random
import shutil

from test_sequences import brute_sessions, made_up_trips

from velotrack.schema import TRIP_SCHEMA
from velotrack.streaming import trips as stream_trips


def trip(bike, start, minutes):
    stop = start + dt.timedelta(minutes=minutes)
    return (abs(minutes) * 60, start, stop, 1, "S", 40.0, -74.0, 2, "E", 40.1, -74.1, bike,
            "Subscriber", "1985", 1)


def run_stream(spark, tmp_path, batches):
    """Write each batch as its own file and stream them one per trigger."""
    src = tmp_path / "src"
    src.mkdir()
    for i, rows in enumerate(batches):
        staged = tmp_path / f"stage{i}"
        spark.createDataFrame(rows, TRIP_SCHEMA).coalesce(1).write.parquet(str(staged))
        (part,) = staged.glob("part-*.parquet")
        shutil.copy(part, src / f"part{i:03d}.parquet")
    stream = stream_trips.trip_stream(spark, str(src), max_files=1)
    root = tmp_path / "run"
    stream_trips.bike_sessions(stream, str(root / "rows"), str(root / "out"), str(root / "checkpoint"))
    return sorted(tuple(r) for r in stream_trips.current_sessions(spark, str(root / "out")).collect())


def test_late_trips_bridge_and_split_sessions(spark, tmp_path):
    base = dt.datetime(2024, 5, 1, 8, 0)
    first = [trip(1, base, 10), trip(1, base + dt.timedelta(minutes=90), 5),
             trip(2, base, 5), trip(2, base + dt.timedelta(days=1), 5)]
    # Bridges bike 1's two sessions into one.
    second = [trip(1, base + dt.timedelta(minutes=40), 25)]
    # Bike 2: an earlier trip, an exact repeat, and a trip days later.
    third = [trip(2, base - dt.timedelta(minutes=20), 10), trip(2, base, 5),
             trip(2, base + dt.timedelta(days=3), 5)]
    batches = [first, second, third]
    got = run_stream(spark, tmp_path, batches)
    assert got == brute_sessions([r for b in batches for r in b])
    assert [r[3] for r in got if r[0] == 1] == [3]


def test_random_arrival_order_matches_scan(spark, tmp_path):
    rows = made_up_trips(n=800, seed=11)
    rnd = random.Random(3)
    batches = [[], [], [], []]
    for r in rows:
        batches[rnd.randrange(4)].append(r)
    # An empty file arriving first must not break the later batches.
    batches.insert(0, [])
    assert run_stream(spark, tmp_path, batches) == brute_sessions(rows)


def test_stream_job_matches_batch_job_on_odd_tables(spark, data_dir):
    from velotrack import jobs
    odd = str(data_dir / "odd")
    cols = ["bike_id", "session_start", "session_end", "trips"]
    streamed = jobs.streaming_bike_sessions(spark, odd).select(*cols)
    batch = jobs.bike_sessions(spark, odd).select(*cols)
    assert streamed.count() == batch.count()
    assert streamed.exceptAll(batch).count() == 0

"""Per-bike sequences: relocation gaps and usage sessions.

Both need each bike's trips in time order.  A window partitioned by bike
would put every trip of one bike in one task, and one bike may hold a large
share of all trips.  Instead the rows are range partitioned on
(bike_id, time...) so Spark's sampler splits a hot bike over several tasks,
sorted within partitions and checkpointed to the shared checkpoint folder
(which pins the partition order and cuts lineage).  Each partition is then
scanned in Arrow batches with pandas, carrying state from batch to batch,
and the few places where a bike crosses a partition boundary are stitched
together from a per-partition summary of a handful of rows.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from velotrack.functions.shipping import ship_by_value
from velotrack.session import shared_root

ship_by_value(__name__)

# Order of a bike's trips for relocation gaps.
GAP_ORDER = ["starttime", "stoptime", "tripduration", "start_station_id", "end_station_id"]
# Idle time that separates two usage sessions.
SESSION_GAP = pd.Timedelta(minutes=30)


def sorted_runs(df: DataFrame, key: str, order: list[str]) -> DataFrame:
    """Range partition and sort by (key, order), then checkpoint."""
    shared_root(df.sparkSession)
    cols = [key, *order]
    return df.repartitionByRange(*[F.col(c) for c in cols]).sortWithinPartitions(*cols).checkpoint()


# Relocation gaps -------------------------------------------------------------

GAP_SCHEMA = T.StructType(
    [
        T.StructField("kind", T.StringType()),
        T.StructField("pid", T.IntegerType()),
        T.StructField("bike_id", T.LongType()),
        T.StructField("from_station_id", T.LongType()),
        T.StructField("to_station_id", T.LongType()),
        T.StructField("idle_from", T.TimestampNTZType()),
        T.StructField("idle_to", T.TimestampNTZType()),
    ]
)


def _gap_frame(kind, pid, bike, frm, to, t_from, t_to) -> pd.DataFrame:
    return pd.DataFrame(
        {
            "kind": kind,
            "pid": np.int32(pid),
            "bike_id": bike,
            "from_station_id": frm,
            "to_station_id": to,
            "idle_from": t_from,
            "idle_to": t_to,
        }
    )


def _gap_scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Gaps between consecutive rows of a partition, plus its first and last row."""
    pid = TaskContext.get().partitionId()
    last = None
    first = None
    for b in batches:
        if b.empty:
            continue
        b = b.reset_index(drop=True)
        if first is None:
            first = b.iloc[0]
        prev_bike = b["bike_id"].shift(1)
        prev_end = b["end_station_id"].shift(1)
        prev_stop = b["stoptime"].shift(1)
        if last is not None:
            prev_bike.iloc[0] = last["bike_id"]
            prev_end.iloc[0] = last["end_station_id"]
            prev_stop.iloc[0] = last["stoptime"]
        hit = (prev_bike == b["bike_id"]) & (prev_end != b["start_station_id"])
        if hit.any():
            yield _gap_frame(
                "gap", pid, b["bike_id"][hit], prev_end[hit].astype("int64"),
                b["start_station_id"][hit], prev_stop[hit], b["starttime"][hit],
            )
        last = b.iloc[-1]
    if first is not None:
        yield _gap_frame("head", pid, [first["bike_id"]], [None], [first["start_station_id"]],
                         [pd.NaT], [first["starttime"]])
        yield _gap_frame("tail", pid, [last["bike_id"]], [last["end_station_id"]], [None],
                         [last["stoptime"]], [pd.NaT])


def relocation_gaps(trips: DataFrame) -> DataFrame:
    """Consecutive trips of a bike where the next starts elsewhere than the
    last ended.  Exact repeat rows count once."""
    rows = trips.dropDuplicates().select("bike_id", *GAP_ORDER, "stoptime")
    rows = rows.select("bike_id", *GAP_ORDER)
    runs = sorted_runs(rows, "bike_id", GAP_ORDER)
    scanned = runs.mapInPandas(_gap_scan, GAP_SCHEMA)
    inner = scanned.filter(F.col("kind") == "gap")
    edges = scanned.filter(F.col("kind") != "gap").withColumn(
        "k", F.when(F.col("kind") == "head", 0).otherwise(1)
    )
    w = Window.orderBy("pid", "k").rowsBetween(Window.unboundedPreceding, -1)
    tail = F.when(F.col("kind") == "tail", F.struct("bike_id", "from_station_id", "idle_from"))
    stitched = edges.withColumn("prev", F.last(tail, ignorenulls=True).over(w)).filter(
        (F.col("kind") == "head")
        & (F.col("prev.bike_id") == F.col("bike_id"))
        & (F.col("prev.from_station_id") != F.col("to_station_id"))
    )
    boundary = stitched.select(
        "bike_id",
        F.col("prev.from_station_id").alias("from_station_id"),
        "to_station_id",
        F.col("prev.idle_from").alias("idle_from"),
        "idle_to",
    )
    cols = ["bike_id", "from_station_id", "to_station_id", "idle_from", "idle_to"]
    return inner.select(*cols).unionByName(boundary)


# Usage sessions --------------------------------------------------------------

SESSION_ORDER = ["starttime", "stoptime"]

SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("pid", T.IntegerType()),
        T.StructField("head_bike", T.LongType()),
        T.StructField("tail_bike", T.LongType()),
        T.StructField("tail_max", T.TimestampNTZType()),
    ]
)

PIECE_SCHEMA = T.StructType(
    [
        T.StructField("pid", T.IntegerType()),
        T.StructField("bike_id", T.LongType()),
        T.StructField("session_start", T.TimestampNTZType()),
        T.StructField("first_start", T.TimestampNTZType()),
        T.StructField("session_end", T.TimestampNTZType()),
        T.StructField("trips", T.LongType()),
    ]
)


def _summary_scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """First bike, last bike and the last bike's latest stop of a partition."""
    pid = TaskContext.get().partitionId()
    head = tail = tail_max = None
    for b in batches:
        if b.empty:
            continue
        if head is None:
            head = b["bike_id"].iloc[0]
        last_bike = b["bike_id"].iloc[-1]
        m = b.loc[b["bike_id"] == last_bike, "stoptime"].max()
        if tail == last_bike and tail_max is not None:
            m = max(m, tail_max)
        tail, tail_max = last_bike, m
    if head is not None:
        yield pd.DataFrame({"pid": [np.int32(pid)], "head_bike": [head], "tail_bike": [tail],
                            "tail_max": [tail_max]})


def _carry_in(summary: list) -> dict:
    """Latest stop of earlier rows of each partition's first bike."""
    carry, chain_bike, chain_max = {}, None, None
    for row in sorted(summary, key=lambda r: r.pid):
        if chain_bike is not None and chain_bike == row.head_bike:
            carry[row.pid] = chain_max
        if row.head_bike == row.tail_bike and chain_bike == row.tail_bike:
            chain_max = max(chain_max, row.tail_max)
        else:
            chain_bike, chain_max = row.tail_bike, row.tail_max
    return carry


def _session_pieces(b: pd.DataFrame, seed_bike, seed_max, seed_sess):
    """Session pieces of one sorted batch given the state before it."""
    bike = b["bike_id"]
    cummax = b.groupby(bike, sort=False)["stoptime"].cummax()
    prev_max = cummax.groupby(bike, sort=False).shift(1)
    on_seed = bike == seed_bike
    if seed_max is not None and on_seed.any():
        prev_max = prev_max.where(~on_seed | (prev_max >= seed_max), seed_max)
        cummax = cummax.where(~on_seed | (cummax >= seed_max), seed_max)
    new = prev_max.isna() | (b["starttime"] > prev_max + SESSION_GAP)
    sess = b["starttime"].where(new)
    sess = sess.groupby(bike, sort=False).ffill()
    if seed_sess is not None:
        sess = sess.where(~(on_seed & sess.isna()), seed_sess)
    frame = pd.DataFrame({"bike_id": bike, "session_start": sess, "starttime": b["starttime"],
                          "stoptime": b["stoptime"]})
    pieces = frame.groupby(["bike_id", "session_start"], dropna=False, sort=False).agg(
        first_start=("starttime", "min"), session_end=("stoptime", "max"),
        trips=("starttime", "size"),
    ).reset_index()
    state = (bike.iloc[-1], cummax.iloc[-1], sess.iloc[-1] if pd.notna(sess.iloc[-1]) else None)
    return pieces, state


def _session_scan(carry: dict):
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pid = TaskContext.get().partitionId()
        state = None
        for b in batches:
            if b.empty:
                continue
            b = b.reset_index(drop=True)
            if state is None:
                head = b["bike_id"].iloc[0]
                seed_max = carry.get(pid)
                state = (head, None if seed_max is None else pd.Timestamp(seed_max), None)
            pieces, state = _session_pieces(b, *state)
            pieces.insert(0, "pid", np.int32(pid))
            yield pieces[["pid", "bike_id", "session_start", "first_start", "session_end", "trips"]]
    return scan


def usage_sessions(trips: DataFrame) -> DataFrame:
    """Each bike's trips grouped into sessions separated by more than thirty
    idle minutes after the latest stop so far.  Exact repeats count once."""
    rows = trips.dropDuplicates().select("bike_id", *SESSION_ORDER)
    runs = sorted_runs(rows, "bike_id", SESSION_ORDER)
    summary = runs.mapInPandas(_summary_scan, SUMMARY_SCHEMA).collect()
    pieces = runs.mapInPandas(_session_scan(_carry_in(summary)), PIECE_SCHEMA)
    known = pieces.filter(F.col("session_start").isNotNull())
    # A piece at the head of a partition continues the bike's latest session
    # started in an earlier partition: a running maximum over one row per
    # (bike, partition) with a start, where a continuing piece sorts before
    # its own partition's starts.  A bike contributes at most a few rows per
    # partition it spans, so no pairs of partitions are formed.
    cont = pieces.filter(F.col("session_start").isNull()).select(
        "bike_id", "pid", F.lit(0).alias("k"), "session_end", "trips"
    )
    starts = known.groupBy("bike_id", "pid").agg(F.max("session_start").alias("s")).select(
        "bike_id", "pid", F.lit(1).alias("k"), "s"
    )
    earlier = Window.partitionBy("bike_id").orderBy("pid", "k").rowsBetween(Window.unboundedPreceding, -1)
    resolved = (
        cont.unionByName(starts, allowMissingColumns=True)
        .withColumn("session_start", F.max("s").over(earlier))
        .filter(F.col("k") == 0)
    )
    cols = ["bike_id", "session_start", "session_end", "trips"]
    merged = known.select(*cols).unionByName(resolved.select(*cols))
    return merged.groupBy("bike_id", "session_start").agg(
        F.max("session_end").alias("session_end"), F.sum("trips").cast("bigint").alias("trips")
    )

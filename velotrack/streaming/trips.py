"""Trip metrics kept current while loaded rows arrive as a stream.

Sources are Parquet files landing in a folder.  No watermark is set: a trip may arrive arbitrarily late and
must still count, so aggregation state is kept for every group (configure
the RocksDB state store provider for large state).

Sinks use ``foreachBatch`` and write each micro-batch into its own
``batch_id`` partition with dynamic partition overwrite.  A micro-batch that
is replayed after a failure rewrites the same partition, so the output is
exactly once together with the checkpointed source offsets and state.
Aggregates are emitted in update mode as a changelog; readers take the row
of the latest batch for every key.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from velotrack.operators import sequences
from velotrack.schema import TRIP_COLUMNS, TRIP_SCHEMA


def trip_stream(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """Trip rows of the Parquet files arriving under ``path``."""
    reader = spark.readStream.schema(TRIP_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path).select(*TRIP_COLUMNS)


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch into its own partition, replacing a replay."""
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def run_to_end(query_builder, checkpoint: str) -> StreamingQuery:
    """Run a stream over everything available now, then stop."""
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return q


def changelog_sink(path: str) -> Callable[[DataFrame, int], None]:
    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, path, batch_id)
    return sink


def latest_view(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """Current value of every key in a changelog: the row of its latest batch."""
    log = spark.read.parquet(path)
    w = Window.partitionBy(*keys)
    return (
        log.withColumn("_last", F.max("batch_id").over(w))
        .filter(F.col("batch_id") == F.col("_last"))
        .drop("_last", "batch_id")
    )


def daily_counts(stream: DataFrame, out: str, checkpoint: str) -> None:
    """Trips per start date, kept current."""
    agg = stream.groupBy(F.to_date("starttime").alias("date")).agg(
        F.count(F.lit(1)).alias("trip_on_days")
    )
    run_to_end(agg.writeStream.outputMode("update").foreachBatch(changelog_sink(out)), checkpoint)


def hour_start(ts: Column) -> Column:
    """Zone-less start of the hour; date_trunc would pass through the session's zone."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.day(ts), F.hour(ts), F.lit(0), F.lit(0))


def hourly_station_departures(stream: DataFrame, out: str, checkpoint: str) -> None:
    """Departures per start station and clock hour, kept current."""
    agg = stream.groupBy(
        hour_start(F.col("starttime")).alias("window_start"),
        F.col("start_station_id").alias("station_id"),
    ).agg(F.count(F.lit(1)).alias("departures"))
    run_to_end(agg.writeStream.outputMode("update").foreachBatch(changelog_sink(out)), checkpoint)


def dedup_rows(stream: DataFrame, out: str, checkpoint: str) -> None:
    """Each distinct trip row once, however often and whenever it arrives."""
    unique = stream.dropDuplicates(TRIP_COLUMNS)
    run_to_end(unique.writeStream.outputMode("append").foreachBatch(changelog_sink(out)), checkpoint)


def bike_sessions(stream: DataFrame, rows_path: str, out: str, checkpoint: str) -> None:
    """Usage sessions per bike, recomputed from where each batch can change them.

    Every micro-batch is stored (idempotently).  For each bike it touches,
    with earliest new start ``t0``, a current session that ended more than
    the idle gap before ``t0`` cannot change, so the bike's stored rows are
    re-sessionised with the batch operator only from the start of its
    earliest current session ending at or after ``t0 - gap`` (or from ``t0``).
    A late trip that bridges or splits sessions is still handled exactly,
    while a bike with a long history costs only its recent tail.  Each batch
    writes that cut per bike to ``out/cuts`` and the recomputed sessions to
    ``out/sessions``; ``current_sessions`` combines them.
    """
    gap = F.make_dt_interval(secs=F.lit(int(sequences.SESSION_GAP.total_seconds())))

    def sink(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        write_batch(batch, rows_path, batch_id)
        spark = batch.sparkSession
        rows = spark.read.parquet(rows_path)
        first_new = (
            rows.filter(F.col("batch_id") == batch_id)
            .groupBy("bike_id")
            .agg(F.min("starttime").alias("t0"))
        )
        current = current_sessions(spark, out, before=batch_id)
        if current is None:
            cuts = first_new.select("bike_id", F.col("t0").alias("from_time"))
        else:
            reach = (
                current.join(first_new, "bike_id")
                .filter(F.col("session_end") >= F.col("t0") - gap)
                .groupBy("bike_id")
                .agg(F.min("session_start").alias("r"))
            )
            cuts = first_new.join(reach, "bike_id", "left").select(
                "bike_id", F.least("t0", F.coalesce("r", "t0")).alias("from_time")
            )
        write_batch(cuts, f"{out}/cuts", batch_id)
        cut_now = spark.read.parquet(f"{out}/cuts").filter(F.col("batch_id") == batch_id).drop("batch_id")
        # The earliest cut of the batch, one value, reaches the scan as a
        # pushed filter so row groups that end before it are skipped.
        lo = cut_now.agg(F.min("from_time")).first()[0]
        tail = (
            rows.filter(F.col("starttime") >= F.lit(lo))
            .join(cut_now, "bike_id")
            .filter(F.col("starttime") >= F.col("from_time"))
            .select(*TRIP_COLUMNS)
        )
        write_batch(sequences.usage_sessions(tail), f"{out}/sessions", batch_id)

    run_to_end(stream.writeStream.foreachBatch(sink), checkpoint)


def current_sessions(spark: SparkSession, out: str, before: int | None = None) -> DataFrame | None:
    """Sessions of every bike: a session from batch k stays current while no
    later batch re-sessionised its bike from a time at or before its start.

    ``before`` ignores batches from that id on (a replayed batch must not
    see its own earlier attempt).  None when no batch has been written.
    """
    try:
        sessions = spark.read.parquet(f"{out}/sessions")
        cuts = spark.read.parquet(f"{out}/cuts")
    except AnalysisException:
        return None
    if before is not None:
        sessions = sessions.filter(F.col("batch_id") < before)
        cuts = cuts.filter(F.col("batch_id") < before)
    # One cut row per bike and batch that touched it, so a bike's window
    # holds one small row per such batch.
    later = Window.partitionBy("bike_id").orderBy(F.desc("batch_id")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    next_cut = cuts.select(
        "bike_id", "batch_id", F.min("from_time").over(later).alias("later_from")
    )
    return (
        sessions.join(next_cut, ["bike_id", "batch_id"], "left")
        .filter(F.col("later_from").isNull() | (F.col("session_start") < F.col("later_from")))
        .drop("batch_id", "later_from")
    )

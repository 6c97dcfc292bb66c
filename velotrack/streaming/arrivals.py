"""Alert when an area's monthly export has not arrived in time, over the stream of uploads.

Time is what the uploads say: an export counts as missing once any object was
uploaded after its due time, so no alert waits for the export itself.  Every
batch adds its uploads to a list and writes what changed among the alerts: new
ones, ones whose export has come too late, and ones to withdraw because the
export, read only now, was in time after all.  Each batch writes its own
partitions, so one that is repeated after a failure replaces itself and a
restart neither loses nor repeats an alert.  Objects are few and their content
is not kept, so the list stays small.
"""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velotrack.functions import names
from velotrack.streaming.trips import run_to_end, write_batch

UPLOADS = "key string, last_modified timestamp_ntz, batch_id long"
ALERTS = "key string, area string, ym int, due_at timestamp_ntz, arrived_at timestamp_ntz, withdrawn boolean, batch_id long"
GRACE_DAYS = 7


def overdue(uploads: DataFrame, grace_days: int) -> DataFrame:
    """(key, area, ym, due_at, arrived_at) of every expected export that was or is late.

    An area owes an export for each month from its earliest one on, due
    ``grace_days`` days after the first of the following month.
    """
    # As text, so that no session time zone moves it.
    clock = F.lit(uploads.agg(F.max("last_modified").cast("string")).first()[0]).cast("timestamp_ntz")
    arrived = uploads.filter(names.is_export_key(F.col("key"))).groupBy("key").agg(F.max("last_modified").alias("arrived_at"))
    month = F.to_date(names.export_month(F.col("key")).cast("string"), "yyyyMM")
    first = arrived.groupBy(names.area_of(F.col("key")).alias("area")).agg(F.min(month).alias("first"))
    months = F.sequence("first", F.greatest("first", F.to_date(clock)), F.expr("interval 1 month"))
    expected = first.select("area", F.explode(months).alias("month"))
    due = F.date_add(F.add_months("month", 1), grace_days).cast("timestamp_ntz")
    ym = (F.year("month") * 100 + F.month("month")).cast("int")
    owed = expected.select(names.archive_key(F.col("area"), ym).alias("key"), "area", ym.alias("ym"), due.alias("due_at"))
    late = F.col("arrived_at").isNull() | (F.col("arrived_at") > F.col("due_at"))
    return owed.filter(F.col("due_at") <= clock).join(arrived, "key", "left").filter(late)


def current_alerts(spark: SparkSession, path: str, before: int | None = None) -> DataFrame:
    """Alerts that stand, by the last change of each; ``before`` leaves out a batch and those after it."""
    try:
        log = spark.read.schema(ALERTS).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        log = spark.createDataFrame([], ALERTS)
    if before is not None:
        log = log.filter(F.col("batch_id") < before)
    last = log.groupBy("key").agg(F.max_by(F.struct(*log.columns), "batch_id").alias("last")).select("last.*")
    return last.filter("not withdrawn").drop("withdrawn", "batch_id")


def watch(stream: DataFrame, root: str, grace_days: int = GRACE_DAYS) -> None:
    """Take in all uploads that have arrived and keep the alerts under ``root`` current."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        write_batch(batch, f"{root}/uploads", batch_id)
        uploads = spark.read.schema(UPLOADS).parquet(f"{root}/uploads").filter(F.col("batch_id") <= batch_id)
        now, stood = (
            rows.select("key", F.struct("area", "ym", "due_at", "arrived_at").alias(name))
            for rows, name in ((overdue(uploads, grace_days), "now"), (current_alerts(spark, f"{root}/alerts", batch_id), "stood")))
        changed = now.join(stood, "key", "full").filter(~F.col("now").eqNullSafe(F.col("stood")))
        write_batch(changed.select("key", F.coalesce("now", "stood").alias("alert"), F.col("now").isNull().alias("withdrawn")).select(
            "key", "alert.*", "withdrawn"), f"{root}/alerts", batch_id)

    uploads = stream.select("key", "last_modified")
    run_to_end(uploads.writeStream.foreachBatch(sink), f"{root}/checkpoint")

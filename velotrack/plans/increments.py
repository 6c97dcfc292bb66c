"""Keep the daily reports current from each export's share of them.

A share holds an export's trips and their summed duration per date and gender.
When an export is replaced, only its own rows are read again: the reports of the
months it touches are added up anew from the small shares of all exports.
Shares are numbered like loads, so an old one stops counting when its export's
next load is stored.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velotrack.functions.convert import year_month
from velotrack.operators import reports
from velotrack.plans import backfill, exports
from velotrack.plans.backfill import Warehouse

# Number of the load that rows stored before the warehouse count as.
FIRST_LOAD = 0


def _write_shares(rows: DataFrame, wh: Warehouse) -> None:
    """Add the shares of rows that name their export and load."""
    shares = rows.groupBy("src_key", "load_id", F.to_date("starttime").alias("date"), "gender").agg(
        F.sum("tripduration").alias("duration_sum"), F.count("*").alias(reports.COUNT))
    shares.write.mode("append").parquet(wh.shares)


def store_shares(wh: Warehouse, stored: DataFrame) -> None:
    """Work out the shares of a whole stored table, once."""
    _write_shares(stored.withColumn("load_id", F.lit(FIRST_LOAD).cast("long")), wh)


def current_sums(spark: SparkSession, wh: Warehouse, replaced: bool = True) -> DataFrame:
    """Sums per date and gender over the shares that count; with ``replaced`` false, as before the first load."""
    shares = spark.read.parquet(wh.shares)
    if replaced:
        latest = backfill.latest_loads(spark, wh).withColumnRenamed("load_id", "latest")
        shares = shares.join(latest, "src_key", "left").filter(F.col("load_id") == F.coalesce("latest", F.lit(FIRST_LOAD)))
    else:
        shares = shares.filter(F.col("load_id") == FIRST_LOAD)
    return shares.groupBy("date", "gender").agg(F.sum("duration_sum").alias("duration_sum"), F.sum(reports.COUNT).alias(reports.COUNT))


def refresh_from_shares(spark: SparkSession, wh: Warehouse, stored: DataFrame | None, keys: list[str]) -> list[int]:
    """Rewrite the four reports of every month that the given exports touched before or touch now."""
    loads = backfill.latest_loads(spark, wh)
    _write_shares(backfill.stored_trips(spark, wh).filter(F.col("src_key").isin(keys)).join(loads, "src_key"), wh)
    month = year_month(F.col("date"))
    touched = spark.read.parquet(wh.shares).filter(F.col("src_key").isin(keys)).select(month.alias("ym")).distinct()
    months = sorted(row.ym for row in touched.collect())
    if months:
        exports.write_partials(current_sums(spark, wh).filter(month.isin(months)), wh.reports, months)
    return months


def changed_report_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows of the gender summary that are new, gone or different, from the sums before and after."""
    def rows(sums: DataFrame, when: str) -> DataFrame:
        return reports.gender_summary_report(sums).select(
            "date", "gender", F.col(reports.COUNT).alias(f"trips_{when}"), F.col(reports.SEC).alias(f"avg_{when}"))

    both = rows(before, "before").join(rows(after, "after"), ["date", "gender"], "full")
    same = F.col("trips_before").eqNullSafe(F.col("trips_after")) & F.col("avg_before").eqNullSafe(F.col("avg_after"))
    return both.filter(~same).select(
        "date", "gender", *[F.coalesce(f"trips_{when}", F.lit(0)).alias(f"trips_{when}") for when in ("before", "after")],
        "avg_before", "avg_after")

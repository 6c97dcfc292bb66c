"""The four daily trip reports and the month filter they share.

All four reports come from one partial aggregate per (date, gender): the
trip count and the duration sum.  Those partials are tiny (days x genders),
so the only large work is one column-pruned scan with a map-side partial
aggregation; the per-day figures are re-aggregated from the partials, which
keeps the per-day mean exact (it is never derived from rounded per-gender
means).  In a single plan the identical partial aggregates are computed once
thanks to exchange reuse.
"""

import re
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velotrack.functions.convert import clock_text, round_half_even, year_month

SEC = "avg_tripduration_on_days_sec"
HMS = "avg_tripduration_on_days_hms"
COUNT = "trip_on_days"


def month_bounds(startdate: str) -> tuple[str, str]:
    """First second of the parameter's month and of the next month.

    Only the year and month of ``startdate`` ('YYYY-MM-DD') count.
    """
    m = re.match(r"^\s*(\d{4})-(\d{1,2})", startdate)
    if not m:
        raise ValueError(f"startdate must look like YYYY-MM-DD, got {startdate!r}")
    year, month = int(m.group(1)), int(m.group(2))
    lo = date(year, month, 1)
    hi = date(year + (month == 12), month % 12 + 1, 1)
    return f"{lo} 00:00:00", f"{hi} 00:00:00"


def in_month(ts: Column, startdate: str) -> Column:
    """Half-open month range on a zone-less timestamp; pushed to the scan."""
    lo, hi = month_bounds(startdate)
    return (ts >= F.lit(lo).cast("timestamp_ntz")) & (ts < F.lit(hi).cast("timestamp_ntz"))


def month_filter(trips: DataFrame, startdate: str) -> DataFrame:
    """Trips that start in the calendar month of ``startdate``."""
    return trips.filter(in_month(F.col("starttime"), startdate))


# Trips that start in the calendar month of the :startdate parameter
# ('YYYY-MM-DD', only year and month count), for ``spark.sql`` with the trip
# DataFrame bound as {trips}.  The bounds fold to constants, so they reach
# the Parquet scan as pushed filters.
MONTH_TRIPS_SPARK_SQL = """
SELECT * FROM {trips}
WHERE starttime >= make_timestamp_ntz(year(to_date(:startdate)), month(to_date(:startdate)), 1, 0, 0, 0)
  AND starttime < make_timestamp_ntz(year(to_date(:startdate)), month(to_date(:startdate)), 1, 0, 0, 0)
                  + INTERVAL 1 MONTH
"""


def month_filter_sql(trips: DataFrame, startdate: str) -> DataFrame:
    """``month_filter`` as parameterized Spark SQL: the month is bound as a
    named parameter, never pasted into the query text."""
    month_bounds(startdate)
    return trips.sparkSession.sql(MONTH_TRIPS_SPARK_SQL, args={"startdate": startdate}, trips=trips)


def day_gender_partials(trips: DataFrame) -> DataFrame:
    """(date, gender, trip_on_days, duration_sum) per start date and gender."""
    return (
        trips.select(F.to_date("starttime").alias("date"), "gender", "tripduration")
        .groupBy("date", "gender")
        .agg(F.count(F.lit(1)).alias(COUNT), F.sum("tripduration").alias("duration_sum"))
    )


def _mean_columns(duration_sum: Column, count: Column) -> list[Column]:
    sec = round_half_even(duration_sum.cast("double") / count)
    return [sec.alias(SEC), clock_text(sec).alias(HMS)]


def trip_count_report(partials: DataFrame) -> DataFrame:
    return (
        partials.groupBy("date")
        .agg(F.sum(COUNT).alias(COUNT))
    )


def avg_duration_report(partials: DataFrame) -> DataFrame:
    day = partials.groupBy("date").agg(
        F.sum("duration_sum").alias("s"), F.sum(COUNT).alias("n")
    )
    return day.select("date", *_mean_columns(F.col("s"), F.col("n")))


def trips_by_gender_report(partials: DataFrame) -> DataFrame:
    return partials.select("date", "gender", COUNT)


def gender_summary_report(partials: DataFrame) -> DataFrame:
    return partials.select(
        "date", "gender", *_mean_columns(F.col("duration_sum"), F.col(COUNT)), COUNT
    )


def daily_trip_count(trips: DataFrame) -> DataFrame:
    """Trips per start date."""
    return trip_count_report(day_gender_partials(trips)).orderBy("date")


def daily_avg_duration(trips: DataFrame) -> DataFrame:
    """Mean duration per start date, rounded half to even, and as HH:MM:SS."""
    return avg_duration_report(day_gender_partials(trips)).orderBy("date")


def daily_trips_by_gender(trips: DataFrame) -> DataFrame:
    """Trips per start date and gender code."""
    return trips_by_gender_report(day_gender_partials(trips)).orderBy("date", "gender")


def daily_gender_summary(trips: DataFrame) -> DataFrame:
    """Mean duration and trips per start date and gender code."""
    return gender_summary_report(day_gender_partials(trips)).orderBy("date", "gender")


BUNDLE_COLUMNS = ["report", "date", "gender", SEC, HMS, COUNT]


def report_bundle(trips: DataFrame) -> DataFrame:
    """The four reports in one result, tagged by report name.

    One scan feeds one partial aggregate per (date, gender); grouping sets
    then add the per-day totals (exact sums, not rounded means), and a
    generator turns each day row into its 'trip-count' and
    'tripduration-avg' rows and each (date, gender) row into its
    'trip-by-gender' and 'tripdata-full' rows.
    """
    p = day_gender_partials(trips)
    g = p.groupingSets([["date", "gender"], ["date"]], "date", "gender").agg(
        F.sum(COUNT).alias("n"), F.sum("duration_sum").alias("s"), F.grouping_id().alias("level")
    )
    sec, hms = _mean_columns(F.col("s"), F.col("n"))
    null_long = F.lit(None).cast("bigint")
    null_sec = F.lit(None).cast("double")
    null_hms = F.lit(None).cast("string")

    def row(name, gender, s, h, n):
        return F.struct(F.lit(name).alias("report"), gender.alias("gender"), s.alias(SEC),
                        h.alias(HMS), n.alias(COUNT))

    day_rows = F.array(
        row("trip-count", null_long, null_sec, null_hms, F.col("n")),
        row("tripduration-avg", null_long, sec, hms, null_long),
    )
    gender_rows = F.array(
        row("trip-by-gender", F.col("gender"), null_sec, null_hms, F.col("n")),
        row("tripdata-full", F.col("gender"), sec, hms, F.col("n")),
    )
    out = g.select("date", F.explode(F.when(F.col("level") == 1, day_rows).otherwise(gender_rows)).alias("r"))
    return out.select(F.col("r.report").alias("report"), "date", "r.gender", f"r.{SEC}", f"r.{HMS}",
                      f"r.{COUNT}")


def report_invariants(trips: DataFrame) -> DataFrame:
    """Per date, whether the four reports agree.

    Day totals from the by-gender and full reports must equal the day count,
    and the count-weighted mean of the rounded per-gender means must be
    within one second of the day's rounded mean.  The four reports come from
    the one-scan bundle and are pivoted per date by one aggregate.
    """
    b = report_bundle(trips)

    def of(report: str, value: Column) -> Column:
        return F.when(F.col("report") == report, value)

    per_day = b.groupBy("date").agg(
        F.sum(of("trip-count", F.col(COUNT))).alias("trips"),
        F.sum(of("trip-by-gender", F.col(COUNT))).alias("gender_sum"),
        F.sum(of("tripdata-full", F.col(COUNT))).alias("full_sum"),
        F.max(of("tripduration-avg", F.col(SEC))).alias("avg_sec"),
        F.sum(of("tripdata-full", F.col(SEC) * F.col(COUNT))).alias("weighted"),
    )
    return per_day.select(
        "date",
        "trips",
        "gender_sum",
        "full_sum",
        "avg_sec",
        (F.col("weighted") / F.col("full_sum")).alias("weighted_gender_avg"),
        (
            (F.col("trips") == F.col("gender_sum"))
            & (F.col("trips") == F.col("full_sum"))
            & (F.abs(F.col("avg_sec") - F.col("weighted") / F.col("full_sum")) <= 1)
        ).alias("consistent"),
    ).orderBy("date")


def with_month_key(trips: DataFrame) -> DataFrame:
    return trips.withColumn("ym", year_month(F.col("starttime")))


# Reference SQL (DuckDB dialect) of the daily reports over a ``trips`` table,
# used to cross-check results with an independent engine.
_DAY_GENDER_SQL = """
select cast(starttime as date) as date, gender,
       count(*) as n, avg(tripduration) as mean
from trips group by 1, 2
"""

DAILY_TRIP_COUNT_SQL = """
select cast(starttime as date) as date, count(*) as trip_on_days
from trips group by 1 order by 1
"""

DAILY_AVG_DURATION_SQL = """
select date, sec as avg_tripduration_on_days_sec,
       printf('%02d:%02d:%02d', (cast(sec as bigint) // 3600) % 24,
              (cast(sec as bigint) // 60) % 60, cast(sec as bigint) % 60) as avg_tripduration_on_days_hms
from (select cast(starttime as date) as date, round_even(avg(tripduration), 0) as sec
      from trips group by 1)
order by date
"""

DAILY_TRIPS_BY_GENDER_SQL = """
select cast(starttime as date) as date, gender, count(*) as trip_on_days
from trips group by 1, 2 order by 1, 2
"""

DAILY_GENDER_SUMMARY_SQL = """
select date, gender, sec as avg_tripduration_on_days_sec,
       printf('%02d:%02d:%02d', (cast(sec as bigint) // 3600) % 24,
              (cast(sec as bigint) // 60) % 60, cast(sec as bigint) % 60) as avg_tripduration_on_days_hms,
       n as trip_on_days
from (select cast(starttime as date) as date, gender, round_even(avg(tripduration), 0) as sec,
             count(*) as n
      from trips group by 1, 2)
order by date, gender
"""

MONTH_FILTER_MARCH_2024_SQL = """
select * from trips
where starttime >= timestamp '2024-03-01 00:00:00' and starttime < timestamp '2024-04-01 00:00:00'
"""

MARCH_2024_GENDER_SUMMARY_SQL = DAILY_GENDER_SUMMARY_SQL.replace(
    "from trips group by 1, 2)",
    "from trips where starttime >= timestamp '2024-03-01 00:00:00'"
    " and starttime < timestamp '2024-04-01 00:00:00' group by 1, 2)",
)

_HMS = ("printf('%02d:%02d:%02d', (cast(sec as bigint) // 3600) % 24, "
        "(cast(sec as bigint) // 60) % 60, cast(sec as bigint) % 60)")

REPORT_BUNDLE_SQL = f"""
select 'trip-count' as report, cast(starttime as date) as date, cast(null as bigint) as gender,
       cast(null as double) as avg_tripduration_on_days_sec,
       cast(null as varchar) as avg_tripduration_on_days_hms, count(*) as trip_on_days
from trips group by 2
union all
select 'tripduration-avg', date, null, sec, {_HMS}, null
from (select cast(starttime as date) as date, round_even(avg(tripduration), 0) as sec from trips group by 1)
union all
select 'trip-by-gender', cast(starttime as date), gender, null, null, count(*)
from trips group by 2, 3
union all
select 'tripdata-full', date, gender, sec, {_HMS}, n
from (select cast(starttime as date) as date, gender, round_even(avg(tripduration), 0) as sec,
             count(*) as n from trips group by 1, 2)
"""

REPORT_INVARIANTS_SQL = """
with g as (
  select cast(starttime as date) as date, gender, count(*) as n,
         round_even(avg(tripduration), 0) as sec
  from trips group by 1, 2
), d as (
  select cast(starttime as date) as date, count(*) as n, round_even(avg(tripduration), 0) as sec
  from trips group by 1
), w as (
  select date, sum(n) as s, sum(sec * n) / sum(n) as wavg from g group by 1
)
select d.date, d.n as trips, w.s as gender_sum, w.s as full_sum, d.sec as avg_sec,
       w.wavg as weighted_gender_avg,
       (d.n = w.s and abs(d.sec - w.wavg) <= 1) as consistent
from d join w using (date) order by d.date
"""

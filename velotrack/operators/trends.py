"""Monthly and daily trend reports over stored trips.

Each report first reduces the trips to a small table (per day, month,
hour or route) with a partial aggregate; windows and joins then run on that
reduced table only, never on trip rows.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velotrack.functions.convert import year_month
from velotrack.functions.text import trim_space

# Age bands by rider age in years, upper bound exclusive.
AGE_BANDS = [("<25", 10, 25), ("25-34", 25, 35), ("35-49", 35, 50), ("50-64", 50, 65), ("65+", 65, 101)]
EARTH_RADIUS_KM = 6371.0


def _monthly_counts(trips: DataFrame) -> DataFrame:
    return trips.groupBy(year_month(F.col("starttime")).alias("ym")).agg(
        F.count(F.lit(1)).alias("trips")
    )


def _daily_counts(trips: DataFrame) -> DataFrame:
    return trips.groupBy(F.to_date("starttime").alias("date")).agg(F.count(F.lit(1)).alias("trips"))


def usertype_mix(trips: DataFrame) -> DataFrame:
    """Trips per month and cleaned user type, with the month's share."""
    counts = trips.groupBy(
        year_month(F.col("starttime")).alias("ym"),
        F.lower(trim_space(F.col("usertype"))).alias("usertype"),
    ).agg(F.count(F.lit(1)).alias("trips"))
    total = F.sum("trips").over(Window.partitionBy("ym"))
    return counts.withColumn("share", F.col("trips") / total)


def age_band(birthyear: F.Column, start: F.Column) -> F.Column:
    text = trim_space(birthyear)
    age = F.year(start) - text.cast("int")
    band = F.lit("unknown")
    for name, lo, hi in reversed(AGE_BANDS):
        band = F.when((age >= lo) & (age < hi), F.lit(name)).otherwise(band)
    return F.when(text.rlike(r"^[0-9]{4}$"), band).otherwise(F.lit("unknown"))


def age_bands(trips: DataFrame) -> DataFrame:
    """Trips per month and rider age band from the free-text birth year."""
    return trips.groupBy(
        year_month(F.col("starttime")).alias("ym"),
        age_band(F.col("birthyear"), F.col("starttime")).alias("band"),
    ).agg(F.count(F.lit(1)).alias("trips"))


def rolling_7day(trips: DataFrame) -> DataFrame:
    """Daily trips and the total of the seven calendar days ending that day."""
    daily = _daily_counts(trips)
    # One row per day, so one ordered window over them is small.
    w = Window.orderBy(F.unix_date("date")).rangeBetween(-6, 0)
    return daily.withColumn("trips_7d", F.sum("trips").over(w).cast("bigint"))


def _previous_month(ym: F.Column) -> F.Column:
    return F.when(ym % 100 == 1, ym - 89).otherwise(ym - 1)


def month_over_month(trips: DataFrame) -> DataFrame:
    """Monthly trips against the previous calendar month."""
    m = _monthly_counts(trips)
    # One row per month, so one ordered window over them is small; the
    # preceding row counts only when it is the previous calendar month.
    before = F.lag(F.struct("ym", "trips")).over(Window.orderBy("ym"))
    out = m.select(
        "ym", "trips",
        F.when(before["ym"] == _previous_month(F.col("ym")), before["trips"]).alias("prev_trips"),
    )
    return out.select(
        "ym", "trips", "prev_trips",
        (F.col("trips") / F.col("prev_trips") - 1).alias("growth"),
    )


def hourly_profile(trips: DataFrame) -> DataFrame:
    """Trips by hour, weekdays against weekends, and per active day."""
    by_day_hour = trips.groupBy(
        F.to_date("starttime").alias("date"), F.hour("starttime").alias("hour")
    ).agg(F.count(F.lit(1)).alias("n"))
    day_type = F.when(F.dayofweek("date").isin(1, 7), F.lit("weekend")).otherwise(F.lit("weekday"))
    # (date, hour) counts are at most 24 rows per calendar day, so a window
    # per day type over them counts its active dates without a second scan:
    # the dense rank of the last date is the number of distinct dates.
    per_type = Window.partitionBy("day_type")
    typed = (
        by_day_hour.withColumn("day_type", day_type)
        .withColumn("day_no", F.dense_rank().over(per_type.orderBy("date")))
        .withColumn("days", F.max("day_no").over(per_type))
    )
    hours = typed.groupBy("day_type", "hour").agg(
        F.sum("n").cast("bigint").alias("trips"), F.first("days").alias("days")
    )
    return hours.select(
        "day_type", F.col("hour").cast("int").alias("hour"), "trips",
        (F.col("trips") / F.col("days")).alias("per_day"),
    )


def top_routes(trips: DataFrame, k: int = 10) -> DataFrame:
    """The k most used (start, end) routes of each month."""
    routes = trips.groupBy(
        year_month(F.col("starttime")).alias("ym"), "start_station_id", "end_station_id"
    ).agg(F.count(F.lit(1)).alias("trips"))
    w = Window.partitionBy("ym").orderBy(F.desc("trips"), "start_station_id", "end_station_id")
    ranked = routes.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.filter(F.col("rank") <= k).select(
        "ym", "rank", "start_station_id", "end_station_id", "trips"
    )


def haversine_km(lat1, lon1, lat2, lon2) -> F.Column:
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlmb = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def distance_stats(trips: DataFrame) -> DataFrame:
    """Straight-line distance and speed per month over measurable trips."""
    coords = ["start_station_lat", "start_station_lon", "end_station_lat", "end_station_lon"]
    measured = F.lit(True)
    for c in coords:
        measured = measured & (F.col(c) != 0.0)
    km = haversine_km(*[F.col(c) for c in coords])
    kmh = F.when(measured & (F.col("tripduration") > 0), km / (F.col("tripduration") / 3600.0))
    rows = trips.select(
        year_month(F.col("starttime")).alias("ym"),
        F.when(measured, km).alias("km"),
        kmh.alias("kmh"),
    )
    return rows.groupBy("ym").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count("km").alias("measured"),
        F.avg("km").alias("mean_km"),
        F.max("km").alias("max_km"),
        F.avg("kmh").alias("mean_kmh"),
    )


def round_trip_share(trips: DataFrame) -> DataFrame:
    """Share of trips per month that end where they started."""
    rows = trips.select(
        year_month(F.col("starttime")).alias("ym"),
        (F.col("start_station_id") == F.col("end_station_id")).alias("round"),
    )
    agg = rows.groupBy("ym").agg(
        F.count(F.lit(1)).alias("trips"), F.count(F.when(F.col("round"), 1)).alias("round_trips")
    )
    return agg.withColumn("share", F.col("round_trips") / F.col("trips"))


def peak_days(trips: DataFrame) -> DataFrame:
    """Busiest and quietest day of each month; ties go to the earliest date."""
    daily = _daily_counts(trips).withColumn("ym", year_month(F.col("date")))
    busiest = F.min_by(F.struct("date", "trips"), F.struct(-F.col("trips"), F.col("date")))
    quietest = F.min_by(F.struct("date", "trips"), F.struct(F.col("trips"), F.col("date")))
    agg = daily.groupBy("ym").agg(busiest.alias("b"), quietest.alias("q"))
    return agg.select(
        "ym",
        F.col("b.date").alias("busiest_date"), F.col("b.trips").alias("busiest_trips"),
        F.col("q.date").alias("quietest_date"), F.col("q.trips").alias("quietest_trips"),
    )


def bike_daily_utilization(trips: DataFrame) -> DataFrame:
    """Trips and riding seconds per bike and date."""
    return trips.groupBy(F.to_date("starttime").alias("date"), "bike_id").agg(
        F.count(F.lit(1)).alias("trips"), F.sum("tripduration").alias("ride_seconds")
    )


# Reference SQL (DuckDB dialect) over a ``trips`` table.
_YM = "cast(year(starttime) * 100 + month(starttime) as integer)"

USERTYPE_MIX_SQL = f"""
select ym, usertype, trips, trips / sum(trips) over (partition by ym) as share
from (select {_YM} as ym, lower(regexp_replace(usertype, '^\\s+|\\s+$', '', 'g')) as usertype,
             count(*) as trips
      from trips group by 1, 2)
"""

AGE_BANDS_SQL = f"""
with t as (
  select {_YM} as ym, regexp_replace(birthyear, '^\\s+|\\s+$', '', 'g') as byr, year(starttime) as y
  from trips
), a as (
  select ym, case when regexp_full_match(byr, '[0-9]{{4}}') then y - cast(byr as integer) end as age from t
)
select ym,
       case when age is null or age < 10 or age > 100 then 'unknown'
            when age < 25 then '<25' when age < 35 then '25-34' when age < 50 then '35-49'
            when age < 65 then '50-64' else '65+' end as band,
       count(*) as trips
from a group by 1, 2
"""

ROLLING_7DAY_SQL = """
select date, trips,
       sum(trips) over (order by date range between interval 6 days preceding and current row) as trips_7d
from (select cast(starttime as date) as date, count(*) as trips from trips group by 1)
"""

MONTH_OVER_MONTH_SQL = f"""
with m as (select {_YM} as ym, count(*) as trips from trips group by 1)
select m.ym, m.trips, p.trips as prev_trips, m.trips / p.trips - 1 as growth
from m left join m p
  on p.ym = case when m.ym % 100 = 1 then m.ym - 89 else m.ym - 1 end
"""

HOURLY_PROFILE_SQL = """
with t as (
  select case when dayofweek(starttime) in (0, 6) then 'weekend' else 'weekday' end as day_type,
         cast(hour(starttime) as integer) as hour, cast(starttime as date) as date
  from trips
), d as (select day_type, count(distinct date) as days from t group by 1)
select t.day_type, hour, count(*) as trips, count(*) / any_value(d.days) as per_day
from t join d using (day_type) group by 1, 2
"""

TOP_ROUTES_SQL = f"""
select ym, rank, start_station_id, end_station_id, trips from (
  select ym, start_station_id, end_station_id, trips,
         cast(row_number() over (partition by ym order by trips desc, start_station_id,
                                 end_station_id) as integer) as rank
  from (select {_YM} as ym, start_station_id, end_station_id, count(*) as trips
        from trips group by 1, 2, 3))
where rank <= 10
"""

ROUND_TRIP_SHARE_SQL = f"""
select {_YM} as ym, count(*) as trips,
       count(*) filter (where start_station_id = end_station_id) as round_trips,
       (count(*) filter (where start_station_id = end_station_id)) / count(*) as share
from trips group by 1
"""

PEAK_DAYS_SQL = f"""
with d as (select cast(starttime as date) as date, {_YM} as ym, count(*) as trips
           from trips group by 1, 2)
select ym,
       arg_min(date, (-trips, date)) as busiest_date, max(trips) as busiest_trips,
       arg_min(date, (trips, date)) as quietest_date, min(trips) as quietest_trips
from d group by 1
"""

BIKE_DAILY_UTILIZATION_SQL = """
select cast(starttime as date) as date, bike_id, count(*) as trips, sum(tripduration) as ride_seconds
from trips group by 1, 2
"""

TRIP_DISTANCE_SQL = """
with d as (
  select cast(year(starttime) * 100 + month(starttime) as integer) as ym, tripduration,
         start_station_lat <> 0.0 and start_station_lon <> 0.0
           and end_station_lat <> 0.0 and end_station_lon <> 0.0 as measured,
         2 * 6371.0 * asin(least(1.0, sqrt(
           pow(sin((radians(end_station_lat) - radians(start_station_lat)) / 2), 2)
           + cos(radians(start_station_lat)) * cos(radians(end_station_lat))
             * pow(sin((radians(end_station_lon) - radians(start_station_lon)) / 2), 2)))) as km
  from trips
)
select ym, count(*) as trips, count(*) filter (where measured) as measured,
       avg(km) filter (where measured) as mean_km, max(km) filter (where measured) as max_km,
       avg(km / (tripduration / 3600.0)) filter (where measured and tripduration > 0) as mean_kmh
from d group by ym
"""

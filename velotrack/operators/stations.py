"""Station analytics: departures, flows, ranks, dimension and name history.

Every trip row has a start side and an end side.  Aggregations are
per-station or per (date, station); they run as partial (map-side)
aggregates so a busy hub such as a shared ferry terminal is combined inside
each task before the shuffle instead of landing whole on one reducer.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velotrack.functions.convert import year_month
from velotrack.functions.text import nfc_strip


def daily_departures(trips: DataFrame) -> DataFrame:
    """Departures and mean duration per start station and date."""
    return trips.groupBy(
        F.to_date("starttime").alias("date"), F.col("start_station_id").alias("station_id")
    ).agg(F.count(F.lit(1)).alias("departures"), F.avg("tripduration").alias("mean_duration"))


def net_flow(trips: DataFrame) -> DataFrame:
    """Departures (by start date) and arrivals (by stop date) per station."""
    dep = trips.select(
        F.to_date("starttime").alias("date"), F.col("start_station_id").alias("station_id"),
        F.lit(1).alias("d"), F.lit(0).alias("a"),
    )
    arr = trips.select(
        F.to_date("stoptime").alias("date"), F.col("end_station_id").alias("station_id"),
        F.lit(0).alias("d"), F.lit(1).alias("a"),
    )
    agg = dep.unionByName(arr).groupBy("date", "station_id").agg(
        F.sum("d").cast("bigint").alias("departures"), F.sum("a").cast("bigint").alias("arrivals")
    )
    return agg.withColumn("net", F.col("arrivals") - F.col("departures"))


def rank_by_month(trips: DataFrame) -> DataFrame:
    """Start stations ranked by departures within each month (ties share)."""
    counts = trips.groupBy(
        year_month(F.col("starttime")).alias("ym"), F.col("start_station_id").alias("station_id")
    ).agg(F.count(F.lit(1)).alias("departures"))
    w = Window.partitionBy("ym").orderBy(F.desc("departures"))
    return counts.withColumn("rank", F.rank().over(w).cast("int"))


def _sides(trips: DataFrame) -> DataFrame:
    """Start and end side of every row; the end side of a round trip weighs 0."""
    start = trips.select(
        F.col("start_station_id").alias("station_id"),
        F.col("start_station_name").alias("name"),
        F.col("start_station_lat").alias("lat"),
        F.col("start_station_lon").alias("lon"),
        "starttime",
        F.lit(1).alias("w"),
    )
    end = trips.select(
        F.col("end_station_id").alias("station_id"),
        F.col("end_station_name").alias("name"),
        F.col("end_station_lat").alias("lat"),
        F.col("end_station_lon").alias("lon"),
        "starttime",
        F.when(F.col("start_station_id") == F.col("end_station_id"), 0).otherwise(1).alias("w"),
    )
    return start.unionByName(end)


def dimension_latest(trips: DataFrame) -> DataFrame:
    """One record per station: latest name and position, first/last use, trips.

    The latest side wins; among sides of the same start time the smallest
    (name, lat, lon) wins, which makes the choice deterministic.
    """
    sides = _sides(trips)
    micros = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"),
                              F.col("starttime"))
    order = F.struct((-micros).alias("t"), "name", "lat", "lon")
    agg = sides.groupBy("station_id").agg(
        F.min_by(F.struct("name", "lat", "lon"), order).alias("latest"),
        F.min("starttime").alias("first_seen"),
        F.max("starttime").alias("last_seen"),
        F.sum("w").cast("bigint").alias("trips"),
    )
    return agg.select(
        "station_id",
        F.col("latest.name").alias("station_name"),
        F.col("latest.lat").alias("lat"),
        F.col("latest.lon").alias("lon"),
        "first_seen",
        "last_seen",
        "trips",
    )


def _clean_names(trips: DataFrame) -> DataFrame:
    """Map (raw, clean) of every distinct raw station name, from one scan of
    the two name columns with a map-side distinct."""
    raw = trips.select(
        F.explode(F.array("start_station_name", "end_station_name")).alias("raw")
    ).distinct()
    return raw.select("raw", nfc_strip(F.col("raw")).alias("clean"))


def name_history(trips: DataFrame) -> DataFrame:
    """Every cleaned spelling per station id with first/last use and rows.

    Trips are first reduced to one row per distinct (start id, start name,
    end id, end name) with first/last start time and row count; that
    aggregate combines map-side, so a hot route is already one row per task
    when it is shuffled.  Each pair gives two sides, which meet the name map
    (NFC plus trimming, computed on distinct raw names only, so Python never
    sees a trip row) in one join, which AQE broadcasts when the measured
    name map is small and shuffles otherwise.  The two sides of a pair that
    name the same station with the same cleaned name count once: they are
    grouped per pair, which the pair aggregate's partitioning already
    satisfies, so that step adds no shuffle.
    """
    pair_key = ["start_station_id", "start_station_name", "end_station_id", "end_station_name"]
    pairs = trips.groupBy(*pair_key).agg(
        F.min("starttime").alias("first_seen"),
        F.max("starttime").alias("last_seen"),
        F.count(F.lit(1)).alias("n"),
    )
    side = F.explode(F.array(
        F.struct(F.col("start_station_id").alias("station_id"), F.col("start_station_name").alias("raw")),
        F.struct(F.col("end_station_id").alias("station_id"), F.col("end_station_name").alias("raw")),
    ))
    sides = pairs.select(*pair_key, "first_seen", "last_seen", "n", side.alias("side"))
    names = _clean_names(trips)
    # Null-safe key: a side without a name keeps its place as a null name.
    named = sides.join(names, F.col("side.raw").eqNullSafe(names["raw"]))
    per_pair = named.groupBy(*pair_key, F.col("side.station_id").alias("station_id"),
                             F.col("clean").alias("station_name")).agg(
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.max("n").alias("n"),
    )
    return per_pair.groupBy("station_id", "station_name").agg(
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum("n").cast("bigint").alias("rows"),
    )


# Reference SQL (DuckDB dialect) over a ``trips`` table.
DAILY_DEPARTURES_SQL = """
select cast(starttime as date) as date, start_station_id as station_id,
       count(*) as departures, avg(tripduration) as mean_duration
from trips group by 1, 2
"""

NET_FLOW_SQL = """
with s as (
  select cast(starttime as date) as date, start_station_id as station_id, 1 as d, 0 as a from trips
  union all
  select cast(stoptime as date), end_station_id, 0, 1 from trips
)
select date, station_id, cast(sum(d) as bigint) as departures, cast(sum(a) as bigint) as arrivals,
       cast(sum(a) - sum(d) as bigint) as net
from s group by 1, 2
"""

RANK_BY_MONTH_SQL = """
select ym, station_id, departures,
       cast(rank() over (partition by ym order by departures desc) as integer) as rank
from (select cast(year(starttime) * 100 + month(starttime) as integer) as ym,
             start_station_id as station_id, count(*) as departures
      from trips group by 1, 2)
"""

STATION_DIMENSION_SQL = """
with sides as (
  select start_station_id as station_id, start_station_name as station_name,
         start_station_lat as lat, start_station_lon as lon, starttime from trips
  union all
  select end_station_id, end_station_name, end_station_lat, end_station_lon, starttime from trips
),
latest as (
  select station_id, station_name, lat, lon,
         row_number() over (partition by station_id
                            order by starttime desc, station_name, lat, lon) as rn
  from sides
),
span as (
  select station_id, min(starttime) as first_seen, max(starttime) as last_seen
  from sides group by station_id
),
uses as (
  select station_id, count(*) as trips from (
    select start_station_id as station_id from trips
    union all
    select end_station_id from trips where end_station_id is distinct from start_station_id
  ) group by station_id
)
select l.station_id, l.station_name, l.lat, l.lon, s.first_seen, s.last_seen, u.trips
from latest l join span s on l.station_id is not distinct from s.station_id
join uses u on l.station_id is not distinct from u.station_id
where l.rn = 1
"""

NAME_HISTORY_SQL = """
with cleaned as (
  select start_station_id as sid, regexp_replace(nfc_normalize(start_station_name), '^\\s+|\\s+$', '', 'g') as sname,
         end_station_id as eid, regexp_replace(nfc_normalize(end_station_name), '^\\s+|\\s+$', '', 'g') as ename,
         starttime
  from trips
),
sides as (
  select sid as station_id, sname as station_name, starttime from cleaned
  union all
  select eid, ename, starttime from cleaned
  where not (sid is not distinct from eid and sname is not distinct from ename)
)
select station_id, station_name, min(starttime) as first_seen, max(starttime) as last_seen,
       count(*) as rows
from sides group by station_id, station_name
"""

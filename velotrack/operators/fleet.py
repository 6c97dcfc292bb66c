"""How many bikes the fleet and each station need, and where riders go instead.

Moves at the same moment are summed before anything is ordered, so the rows
that one day or one station brings to a task are bounded by the moments of a
day, however many trips there are.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velotrack.operators.stations import STATION_DIMENSION_SQL, dimension_latest
from velotrack.operators.trends import EARTH_RADIUS_KM, haversine_km

# Search distances in metres; the last one spans the earth.
FIRST_REACH_M = 250.0
REACH_GROWTH = 4


def _highest(level: Column, at: Column) -> Column:
    """(-level, at) of the highest level, at its earliest moment."""
    return F.min(F.struct((-level).alias("below"), at.alias("at")))


def peak_concurrent_trips(trips: DataFrame) -> DataFrame:
    """The most trips under way at one moment of each date on which a trip starts.

    A trip is under way from its start up to, not including, its stop; one
    that stops no later than it starts never is.  Trips begun on earlier dates
    count, and every repeat counts.
    """
    ridden = trips.filter("stoptime > starttime")
    # Every date has its midnight, so what is under way then has a moment to stand at.
    midnight = F.to_date("starttime").cast("timestamp_ntz")
    moves = (
        ridden.select(F.col("starttime").alias("at"), F.lit(1).alias("change"))
        .union(ridden.select("stoptime", F.lit(-1)))
        .union(trips.filter("starttime is not null").select(midnight, F.lit(0)))
    )
    moments = moves.groupBy("at").agg(F.sum("change").alias("change")).withColumn("date", F.to_date("at"))
    # One row per date: trips under way when it begins.
    earlier = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    before = moments.groupBy("date").agg(F.sum("change").alias("net")).select(
        "date", F.coalesce(F.sum("net").over(earlier), F.lit(0)).alias("carried"))
    started = trips.select(F.to_date("starttime").alias("date")).distinct()
    so_far = F.sum("change").over(Window.partitionBy("date").orderBy("at"))
    levels = moments.withColumn("level", so_far).groupBy("date").agg(_highest(F.col("level"), F.col("at")).alias("peak"))
    return levels.join(before, "date").join(started, "date", "left_semi").select(
        "date", (F.col("carried") - F.col("peak.below")).alias("peak_trips"), F.col("peak.at").alias("peak_at"))


def bikes_needed(trips: DataFrame) -> DataFrame:
    """Bikes that a station must hold when a date begins, so that it never runs empty.

    Departures count at the start station and time, arrivals at the end
    station and time; every date starts afresh.  ``needed_at`` is the earliest
    moment of the greatest shortage, null where none arises.  A move without a
    time belongs to no date.
    """
    moves = trips.select(F.col("start_station_id").alias("station_id"), F.col("starttime").alias("at"), F.lit(1).alias("out"))
    moves = moves.union(trips.select("end_station_id", "stoptime", F.lit(-1))).filter("at is not null")
    moments = moves.groupBy("station_id", "at").agg(F.sum("out").alias("out")).withColumn("date", F.to_date("at"))
    so_far = F.sum("out").over(Window.partitionBy("date", "station_id").orderBy("at"))
    worst = moments.withColumn("short", so_far).groupBy("date", "station_id").agg(
        _highest(F.col("short"), F.col("at")).alias("worst"))
    short = -F.col("worst.below")
    return worst.select("date", "station_id", F.greatest(short, F.lit(0)).cast("long").alias("bikes_needed"),
                        F.when(short > 0, F.col("worst.at")).alias("needed_at"))


def _cells(side: float) -> list[Column]:
    """Cell of a position among cubes of ``side`` metres around the earth's centre."""
    lat, lon, radius = F.radians("lat"), F.radians("lon"), EARTH_RADIUS_KM * 1000 / side
    axes = (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))
    return [F.floor(axis * radius) for axis in axes]


def nearest_stations(trips: DataFrame, count: int = 3) -> DataFrame:
    """The ``count`` nearest other stations of every station with a known position.

    Distances are rounded to metres, ties go to the smaller id.  Stations are
    looked for in the cubes around their own.  Whoever lacks close enough
    neighbours looks again with larger cubes, so only remote stations meet
    many others.
    """
    known = (F.col("lat").between(-90, 90) & F.col("lon").between(-180, 180) & (F.col("lat") != 0) & (F.col("lon") != 0)
             & F.col("station_id").isNotNull())
    stations = dimension_latest(trips).filter(known).select("station_id", "lat", "lon").checkpoint()
    open_stations, answers, reach = stations, None, FIRST_REACH_M
    while True:
        last = reach > 2000 * EARTH_RADIUS_KM
        near = _within(open_stations, stations, reach)
        order = Window.partitionBy("station_id").orderBy("distance_m", "nearby_station_id")
        ranked = near.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count)
        # All stations within reach were seen, so a rank is final if it lies below.
        sure = ranked.groupBy("station_id").agg(F.count("*").alias("n"), F.max("distance_m").alias("far"))
        sure = sure.filter((F.col("n") == count) & (F.col("far") + 1 < reach)) if not last else sure
        found = ranked.join(sure, "station_id", "left_semi").select(
            "station_id", F.col("rank").cast("int").alias("rank"), "nearby_station_id", "distance_m").checkpoint()
        answers = found if answers is None else answers.union(found)
        open_stations = open_stations.join(found, "station_id", "left_anti").checkpoint()
        if last or open_stations.isEmpty():
            return answers
        reach *= REACH_GROWTH


def _within(wanted: DataFrame, stations: DataFrame, reach: float) -> DataFrame:
    """Pairs with their distance: at least all that lie within ``reach`` metres."""
    around = F.array(*[F.struct(*[F.lit(d).alias(axis) for d, axis in zip((x, y, z), "xyz")])
                       for x in (-1, 0, 1) for y in (-1, 0, 1) for z in (-1, 0, 1)])
    x, y, z = _cells(reach)
    homes = stations.select(F.col("station_id").alias("nearby_station_id"), F.col("lat").alias("lat_2"),
                            F.col("lon").alias("lon_2"), x.alias("x"), y.alias("y"), z.alias("z"))
    looks = wanted.select("*", F.explode(around).alias("step")).select(
        "station_id", "lat", "lon", (x + F.col("step.x")).alias("x"), (y + F.col("step.y")).alias("y"),
        (z + F.col("step.z")).alias("z"))
    metres = F.round(haversine_km(F.col("lat"), F.col("lon"), F.col("lat_2"), F.col("lon_2")) * 1000).cast("long")
    pairs = looks.join(homes, ["x", "y", "z"]).filter("station_id != nearby_station_id")
    return pairs.select("station_id", "nearby_station_id", metres.alias("distance_m"))


# Reference SQL (DuckDB dialect) over a ``trips`` table.
PEAK_CONCURRENT_SQL = """
with moves as (
  select starttime as moment, 1 as change from trips where stoptime > starttime
  union all select stoptime, -1 from trips where stoptime > starttime
  union all select cast(cast(starttime as date) as timestamp), 0 from trips where starttime is not null
),
levels as (
  select moment, sum(sum(change)) over (order by moment) as level from moves group by moment
),
ranked as (
  select cast(moment as date) as date, level, moment,
         row_number() over (partition by cast(moment as date) order by level desc, moment) as place
  from levels
)
select date, cast(level as bigint) as peak_trips, moment as peak_at from ranked
where place = 1 and date in (select cast(starttime as date) from trips)
"""

BIKES_NEEDED_SQL = """
with moves as (
  select start_station_id as station_id, starttime as moment, 1 as taken from trips
  union all select end_station_id, stoptime, -1 from trips
),
levels as (
  select cast(moment as date) as date, station_id, moment,
         sum(sum(taken)) over (partition by cast(moment as date), station_id order by moment) as short
  from moves where moment is not null group by station_id, moment
),
ranked as (
  select *, row_number() over (partition by date, station_id order by short desc, moment) as place from levels
)
select date, station_id, cast(greatest(short, 0) as bigint) as bikes_needed,
       case when short > 0 then moment end as needed_at
from ranked where place = 1
"""

NEAREST_STATIONS_SQL = f"""
with s as (
  select station_id, lat, lon from ({STATION_DIMENSION_SQL})
  where lat between -90 and 90 and lon between -180 and 180 and lat <> 0 and lon <> 0
),
pairs as (
  select a.station_id, b.station_id as nearby_station_id,
         cast(round(2 * 6371000.0 * asin(least(1.0, sqrt(
           pow(sin((radians(b.lat) - radians(a.lat)) / 2), 2)
           + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin((radians(b.lon) - radians(a.lon)) / 2), 2)
         )))) as bigint) as distance_m
  from s a join s b on a.station_id <> b.station_id
)
select station_id, cast(rank as integer) as rank, nearby_station_id, distance_m
from (select *, row_number() over (partition by station_id order by distance_m, nearby_station_id) as rank from pairs)
where rank <= 3
"""

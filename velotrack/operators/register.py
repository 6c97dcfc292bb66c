"""Trips with what the station register says, instead of the export's own spellings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

VERSIONED = {"station_name": "name", "station_lat": "lat", "station_lon": "lon", "docks": "docks"}


def with_station_versions(trips: DataFrame, register: DataFrame) -> DataFrame:
    """Each trip with the names, positions and docks registered when it started and ended.

    An entry of ``register`` holds from valid_from until the station's next
    one.  All four values are null where no entry holds yet; what an entry
    leaves null stays null.

    A station's entries are folded into one row, in order, so each trip meets at
    most one row per end and a busy station's trips are never multiplied; its
    entries are few, and the last one that began by then is picked in place.
    """
    entry = F.struct("valid_from", *VERSIONED.values())
    histories = register.groupBy("station_id").agg(F.array_sort(F.collect_list(entry)).alias("history"))

    def held(end: str, time: str) -> Column:
        begun = F.filter(F.col(f"{end}_history"), lambda e: e["valid_from"] <= F.col(time))
        return F.try_element_at(begun, F.lit(-1)).alias(f"{end}_entry")

    def known(end: str) -> DataFrame:
        return histories.select(F.col("station_id").alias(f"{end}_station_id"), F.col("history").alias(f"{end}_history"))

    found = trips.join(known("start"), "start_station_id", "left").join(known("end"), "end_station_id", "left")
    found = found.select(*trips.columns, held("start", "starttime"), held("end", "stoptime"))
    columns: list[Column | str] = []
    for name in trips.columns:
        end, _, field = name.partition("_")
        columns.append(F.col(f"{end}_entry.{VERSIONED[field]}").alias(name) if field in VERSIONED else name)
        if field == "station_lon":
            columns.append(F.col(f"{end}_entry.docks").alias(f"{end}_docks"))
    return found.select(*columns)


# Reference SQL (DuckDB dialect) over ``trips`` and ``station_versions``.
STATION_VERSIONS_SQL = """
select tripduration, starttime, stoptime,
       start_station_id, s.name as start_station_name, s.lat as start_station_lat, s.lon as start_station_lon,
       s.docks as start_docks,
       end_station_id, e.name as end_station_name, e.lat as end_station_lat, e.lon as end_station_lon,
       e.docks as end_docks, bike_id, usertype, birthyear, gender
from trips t
asof left join station_versions s on s.station_id = t.start_station_id and t.starttime >= s.valid_from
asof left join station_versions e on e.station_id = t.end_station_id and t.stoptime >= e.valid_from
"""

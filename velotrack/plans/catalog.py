"""Which monthly exports exist, which are done, and which are pending.

The bucket listing and the marker folder are both small (one row per
object), but they are still handled as DataFrames: the pending set is an
anti join of exports against the ledger on (area, ym), which Spark turns
into a broadcast join only when its runtime size check allows it.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velotrack.functions import names
from velotrack.functions.names import SATELLITE_TAG, area_of, basename

# <area>/YYYYMM-tripfeed.csv.zip with any six leading digits (no month check).
_ANY_EXPORT = r"^[^/]+/[0-9]{6}-tripfeed\.csv\.zip$"


def ledger(run_markers: DataFrame) -> DataFrame:
    """Done months per area: (area, ym, marked_at).

    A marker counts when its key is ``logs/<area>/YYYYMM-tripfeed.log`` with
    a valid month, whatever its body.  Satellite and stray keys do not count.
    """
    key = F.col("key")
    return run_markers.filter(names.is_marker_key(key)).select(
        names.marker_area(key).alias("area"),
        names.marker_month(key).alias("ym"),
        F.col("last_modified").alias("marked_at"),
    )


def marker_months(run_markers: DataFrame) -> DataFrame:
    """Marker keys mentioning the trip feed, with the month read from each."""
    key = F.col("key")
    base = basename(key)
    ym = F.when(base.rlike(r"^[0-9]{6}-tripfeed\.log$"), F.substring(base, 1, 6).cast("int"))
    return run_markers.filter(key.contains("tripfeed.log")).select("key", ym.alias("ym"))


def exports(archives: DataFrame, year: str | None = None) -> DataFrame:
    """Monthly exports of the bucket: (key, area, ym, size, last_modified).

    With ``year``, only that year's months.  Content is never read.
    """
    key = F.col("key")
    out = archives.select("key", "size", "last_modified").filter(names.is_export_key(key))
    out = out.select(
        "key", area_of(key).alias("area"), names.export_month(key).alias("ym"),
        "size", "last_modified",
    )
    if year is not None:
        out = out.filter(F.floor(F.col("ym") / 100) == int(year))
    return out


def pending_exports(archives: DataFrame, run_markers: DataFrame, year: str) -> DataFrame:
    """The year's exports without a completion marker."""
    done = ledger(run_markers).select("area", "ym")
    return exports(archives, year).join(done, ["area", "ym"], "left_anti")


def pending_months(archives: DataFrame, run_markers: DataFrame, year: str) -> DataFrame:
    """Distinct (area, ym) still to load; months come from keys, so gaps stay gaps."""
    return pending_exports(archives, run_markers, year).select("area", "ym").distinct()


def object_names(months: DataFrame) -> DataFrame:
    """Archive, member, staging and marker names of each (area, ym)."""
    area, ym = F.col("area"), F.col("ym")
    return months.select(
        "area",
        "ym",
        names.archive_key(area, ym).alias("archive_key"),
        names.member_name(ym).alias("member"),
        names.staging_path(area, ym).alias("staging_path"),
        names.marker_key(area, ym).alias("marker_key"),
    )


def any_exports(archives: DataFrame) -> DataFrame:
    """The rows of monthly exports, done or not."""
    key = F.col("key")
    return archives.filter(key.rlike(_ANY_EXPORT) & ~key.contains(SATELLITE_TAG))


def done_exports(archives: DataFrame, run_markers: DataFrame) -> DataFrame:
    """Exports of any year that have a completion marker, with both times."""
    key = F.col("key")
    ex = any_exports(archives.select("key", "last_modified")).select(
        "key",
        area_of(key).alias("area"),
        F.substring(basename(key), 1, 6).cast("int").alias("ym"),
        F.col("last_modified").alias("archive_modified"),
    )
    marker = F.concat(F.lit(names.MARKER_PREFIX), F.col("area"), F.lit("/"),
                      F.substring(basename(key), 1, 6), F.lit(names.MARKER_SUFFIX))
    marks = run_markers.select(
        F.col("key").alias("marker_key"), F.col("last_modified").alias("marker_modified")
    )
    return ex.withColumn("marker_key", marker).join(marks, "marker_key").drop("marker_key")


def stale_exports(archives: DataFrame, run_markers: DataFrame) -> DataFrame:
    """Done exports whose archive was uploaded after the month's marker."""
    return done_exports(archives, run_markers).filter(F.col("archive_modified") > F.col("marker_modified")).select(
        "key", "area", "ym", "archive_modified", "marker_modified"
    )


# Reference SQL (DuckDB dialect) over ``archives`` and ``run_markers`` for
# the year 2024.
LEDGER_SQL = """
select regexp_extract(key, '^logs/([^/]+)/', 1) as area,
       cast(substr(regexp_extract(key, '[^/]*$'), 1, 6) as integer) as ym,
       last_modified as marked_at
from run_markers
where regexp_full_match(key, 'logs/[^/]+/[0-9]{4}(0[1-9]|1[0-2])-tripfeed\\.log')
"""

MARKER_MONTHS_SQL = """
select key,
       case when regexp_full_match(regexp_extract(key, '[^/]*$'), '[0-9]{6}-tripfeed\\.log')
            then cast(substr(regexp_extract(key, '[^/]*$'), 1, 6) as integer) end as ym
from run_markers where contains(key, 'tripfeed.log')
"""

PENDING_EXPORTS_2024_SQL = f"""
with e as (
  select key, split_part(key, '/', 1) as area,
         cast(substr(regexp_extract(key, '[^/]*$'), 1, 6) as integer) as ym, size, last_modified
  from archives
  where regexp_full_match(key, '[^/]+/2024(0[1-9]|1[0-2])-tripfeed\\.csv\\.zip')
    and not contains(key, 'JC')
), done as ({LEDGER_SQL})
select e.* from e anti join done using (area, ym)
"""

PENDING_MONTHS_2024_SQL = f"""
select distinct area, ym from ({PENDING_EXPORTS_2024_SQL})
"""

OBJECT_NAMES_2024_SQL = f"""
select area, ym,
       area || '/' || cast(ym as varchar) || '-tripfeed.csv.zip' as archive_key,
       cast(ym as varchar) || '-tripfeed.csv' as member,
       'staging/' || area || '/' || cast(ym as varchar) || '-tripfeed.csv' as staging_path,
       'logs/' || area || '/' || cast(ym as varchar) || '-tripfeed.log' as marker_key
from ({PENDING_MONTHS_2024_SQL})
"""

STALE_EXPORTS_SQL = """
select a.key, split_part(a.key, '/', 1) as area,
       cast(substr(regexp_extract(a.key, '[^/]*$'), 1, 6) as integer) as ym,
       a.last_modified as archive_modified, m.last_modified as marker_modified
from archives a join run_markers m
  on m.key = 'logs/' || split_part(a.key, '/', 1) || '/'
            || substr(regexp_extract(a.key, '[^/]*$'), 1, 6) || '-tripfeed.log'
where regexp_full_match(a.key, '[^/]+/[0-9]{6}-tripfeed\\.csv\\.zip') and not contains(a.key, 'JC')
  and a.last_modified > m.last_modified
"""

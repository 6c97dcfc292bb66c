"""Object-key conventions of the export bucket and the marker folder.

Trip exports are stored as ``<area>/YYYYMM-tripfeed.csv.zip``; each holds a
member ``YYYYMM-tripfeed.csv``.  Staged copies live at
``staging/<area>/YYYYMM-tripfeed.csv`` and completion markers at
``logs/<area>/YYYYMM-tripfeed.log``.  Keys that contain ``JC`` belong to a
satellite system and are never loaded.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# File-name suffixes of the export, its CSV member and its marker.
ARCHIVE_SUFFIX = "-tripfeed.csv.zip"
MEMBER_SUFFIX = "-tripfeed.csv"
MARKER_SUFFIX = "-tripfeed.log"
# Substring that marks satellite-system objects.
SATELLITE_TAG = "JC"
# Folders of staged CSV files and of completion markers.
STAGING_PREFIX = "staging/"
MARKER_PREFIX = "logs/"

# <area>/YYYYMM-tripfeed.csv.zip with a valid month.
_EXPORT_KEY = r"^([^/]+)/([0-9]{4}(0[1-9]|1[0-2]))" + r"-tripfeed\.csv\.zip$"
# logs/<area>/YYYYMM-tripfeed.log with a valid month.
_MARKER_KEY = r"^logs/([^/]+)/([0-9]{4}(0[1-9]|1[0-2]))" + r"-tripfeed\.log$"


def basename(key: Column) -> Column:
    """Text after the last '/'."""
    return F.regexp_extract(key, r"([^/]*)$", 1)


def area_of(key: Column) -> Column:
    """Text before the first '/'."""
    return F.substring_index(key, "/", 1)


def strip_zip(name: Column) -> Column:
    """Name without a trailing '.zip'."""
    return F.regexp_replace(name, r"\.zip$", "")


def leading_month(name: Column) -> Column:
    """Int of the six digits a file name starts with, else null."""
    return F.when(name.rlike(r"^[0-9]{6}"), F.substring(name, 1, 6).cast("int"))


def is_export_key(key: Column) -> Column:
    """True for a well-formed export key outside the satellite system."""
    return key.rlike(_EXPORT_KEY) & ~key.contains(SATELLITE_TAG)


def export_month(key: Column) -> Column:
    """YYYYMM of an export key as int."""
    return F.regexp_extract(key, _EXPORT_KEY, 2).cast("int")


def is_marker_key(key: Column) -> Column:
    """True for a trip-feed marker of a valid month."""
    return key.rlike(_MARKER_KEY)


def marker_area(key: Column) -> Column:
    return F.regexp_extract(key, _MARKER_KEY, 1)


def marker_month(key: Column) -> Column:
    return F.regexp_extract(key, _MARKER_KEY, 2).cast("int")


def month_text(ym: Column) -> Column:
    """YYYYMM with the month zero padded, from an int key."""
    return F.lpad(ym.cast("string"), 6, "0")


def archive_key(area: Column, ym: Column) -> Column:
    return F.concat(area, F.lit("/"), month_text(ym), F.lit(ARCHIVE_SUFFIX))


def member_name(ym: Column) -> Column:
    return F.concat(month_text(ym), F.lit(MEMBER_SUFFIX))


def staging_path(area: Column, ym: Column) -> Column:
    return F.concat(F.lit(STAGING_PREFIX), area, F.lit("/"), member_name(ym))


def marker_key(area: Column, ym: Column) -> Column:
    return F.concat(F.lit(MARKER_PREFIX), area, F.lit("/"), month_text(ym), F.lit(MARKER_SUFFIX))

"""Column names and types of the trip data model."""

from pyspark.sql import types as T

# The fifteen trip columns in file order, with their stored types.
TRIP_FIELDS = [
    ("tripduration", T.LongType()),
    ("starttime", T.TimestampNTZType()),
    ("stoptime", T.TimestampNTZType()),
    ("start_station_id", T.LongType()),
    ("start_station_name", T.StringType()),
    ("start_station_lat", T.DoubleType()),
    ("start_station_lon", T.DoubleType()),
    ("end_station_id", T.LongType()),
    ("end_station_name", T.StringType()),
    ("end_station_lat", T.DoubleType()),
    ("end_station_lon", T.DoubleType()),
    ("bike_id", T.LongType()),
    ("usertype", T.StringType()),
    ("birthyear", T.StringType()),
    ("gender", T.LongType()),
]

TRIP_COLUMNS = [name for name, _ in TRIP_FIELDS]

TRIP_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in TRIP_FIELDS])

# Columns parsed as unsigned 32-bit integers.
UINT_COLUMNS = ["tripduration", "start_station_id", "end_station_id", "bike_id", "gender"]
# Columns parsed as floating point coordinates.
FLOAT_COLUMNS = ["start_station_lat", "start_station_lon", "end_station_lat", "end_station_lon"]
# Columns parsed as zone-less timestamps.
TIME_COLUMNS = ["starttime", "stoptime"]
# Columns kept as text.
TEXT_COLUMNS = ["start_station_name", "end_station_name", "usertype", "birthyear"]

# Converted columns in file order; the first null one names a reject.
CONVERTED_COLUMNS = [n for n in TRIP_COLUMNS if n not in TEXT_COLUMNS]

UINT32_MAX = 4294967295

# Names of the four daily reports, as used in file and folder names.
REPORT_NAMES = ["trip-count", "tripduration-avg", "trip-by-gender", "tripdata-full"]

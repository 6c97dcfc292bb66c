"""Load the stored tables of a data folder.

Every table is one Parquet dataset ``<data_dir>/<name>.parquet``.  Readers
return lazy DataFrames, so column pruning and filter pushdown reach the scan.
"""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from velotrack.schema import TRIP_COLUMNS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored trip table with its fifteen columns in file order."""
    return read_table(spark, data_dir, "trips").select(*TRIP_COLUMNS)


def read_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completion markers (key, body, last_modified); no table means no month is done."""
    try:
        return read_table(spark, data_dir, "run_markers")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], "key string, body string, last_modified timestamp_ntz")


def arriving_path(data_dir: str, name: str) -> str:
    """Stream source path of a table; the pattern matches a single file and a folder of files alike."""
    return f"{data_dir.rstrip('/')}/{name}.parque[t]"

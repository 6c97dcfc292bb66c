"""Move trips to and report results from an external SQL database.

Writes go through Spark's JDBC writer, one connection per task and batched
inserts; reads push the report query down to the database and come back as
a DataFrame.  The URL, table and driver are arguments; any JDBC database
whose driver is on the classpath works.
"""

from pyspark.sql import DataFrame, SparkSession

from velotrack.schema import TRIP_COLUMNS

# Daily trips counted by the database itself.  Spark's writer quotes
# column names, so they are quoted (lower case) here too.
DAILY_COUNT_SQL = (
    'SELECT CAST("starttime" AS DATE) AS trip_date, COUNT(*) AS trip_on_days '
    'FROM {table} GROUP BY CAST("starttime" AS DATE)'
)


def write_trips(trips: DataFrame, url: str, table: str, driver: str,
                batch_size: int = 10000, mode: str = "overwrite") -> None:
    (
        trips.select(*TRIP_COLUMNS)
        .write.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("driver", driver)
        .option("batchsize", batch_size)
        .mode(mode)
        .save()
    )


def read_query(spark: SparkSession, url: str, query: str, driver: str) -> DataFrame:
    return (
        spark.read.format("jdbc")
        .option("url", url)
        .option("query", query)
        .option("driver", driver)
        .option("preferTimestampNTZ", True)
        .load()
    )


def daily_counts_from_db(spark: SparkSession, url: str, table: str, driver: str) -> DataFrame:
    """Daily trip counts computed inside the database."""
    df = read_query(spark, url, DAILY_COUNT_SQL.format(table=table), driver)
    return df.selectExpr("trip_date AS date", "CAST(trip_on_days AS BIGINT) AS trip_on_days")

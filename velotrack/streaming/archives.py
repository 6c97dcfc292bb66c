"""Load monthly exports as they are uploaded, as a file stream.

Export objects arrive as Parquet rows ``(key, size, last_modified, etag,
content)`` in a landing folder.  Each micro-batch goes through the same
steps as the batch backfill, restricted to the batch's objects: only the
year's pending exports are loaded, their reports refreshed and their
markers written last.  The stream checkpoint keeps a restart from skipping
or re-reading a file, and the markers keep an export from ever loading twice.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from velotrack.plans.backfill import Warehouse, run_backfill
from velotrack.streaming.trips import run_to_end

ARCHIVE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("size", T.LongType()),
        T.StructField("last_modified", T.TimestampNTZType()),
        T.StructField("etag", T.StringType()),
        T.StructField("content", T.BinaryType()),
    ]
)


def archive_stream(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(ARCHIVE_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def ingest(stream: DataFrame, wh: Warehouse, legacy: DataFrame | None, year: str,
           checkpoint: str) -> None:
    """Run the ingest stream over everything that has arrived."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        run_backfill(batch.sparkSession, wh, batch, legacy, year)

    run_to_end(stream.writeStream.foreachBatch(sink), checkpoint)

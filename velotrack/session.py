"""Where jobs keep the tables and files they write.

Jobs write under the shared folder the cluster names in
``spark.checkpoint.dir`` (a distributed file system path on a cluster), one
fresh sub-folder per run unless the caller passes an explicit location.
A folder set at run time with ``SparkContext.setCheckpointDir`` (the
setting itself cannot change once the session runs) is used the same way.
Nothing here falls back to a machine-local temporary folder: a session
without either must be given one by whoever builds it.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, read from the session."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; configure a shared folder for job output"
        )
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/velotrack/{job}/{uuid.uuid4().hex}"


def stored(rows: DataFrame, job: str) -> DataFrame:
    """The rows, written once and read back: they are not worked out again, and their size is known to joins."""
    folder = run_folder(rows.sparkSession, job)
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)

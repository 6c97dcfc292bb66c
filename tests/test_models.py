"""How training data is shared by tasks."""

from pyspark.sql import functions as F

from velotrack.operators import models


def test_training_rows_of_one_large_file_are_dealt_out(spark, monkeypatch):
    monkeypatch.setattr(models, "ROWS_PER_TASK", 100)
    rows = spark.range(0, 1000, 1, 1)
    parts = models.dealt_out(rows, 1000).groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in parts) == 1000 and max(r["count"] for r in parts) <= 110
    assert models.dealt_out(rows, 100) is rows

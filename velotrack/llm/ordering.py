"""Number the rows of every group in order, however large a group is."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velotrack.llm.stored import written


def numbered(rows: DataFrame, group: str, order: list[str | Column], name: str) -> DataFrame:
    """``rows`` with ``index``, which counts from 0 in every ``group`` along ``order``, and the group's ``size``.

    The rows are range partitioned by group and order, so a large group is
    spread over many tasks, and stored once under ``name``; what joins them
    later is one row for each group and partition.  Rows that are equal in
    ``order`` are numbered in any order, so name enough columns to tell
    different rows apart.
    """
    keys = [F.col(group), *order]
    placed = written(
        rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
        .withColumn("_place", F.monotonically_increasing_id()), name)
    # The upper bits of such an id are the partition, the lower ones the row in it.
    part = F.shiftright("_place", 33)
    runs = placed.groupBy(F.col(group).alias("_group"), part.alias("_part")).agg(F.min("_place").alias("_first"), F.count("*").alias("_n"))
    earlier = Window.partitionBy("_group").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).withColumn(
        "size", F.sum("_n").over(Window.partitionBy("_group")))
    return placed.join(runs, F.col(group).eqNullSafe(F.col("_group")) & (part == F.col("_part"))).withColumn(
        "index", F.col("_place") - F.col("_first") + F.col("_before")).drop("_place", "_group", "_part", "_first", "_n", "_before")

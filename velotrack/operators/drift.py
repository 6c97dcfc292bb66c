"""Find monthly files whose columns were swapped or changed unit.

Columns are read by position, so such a change goes unnoticed as long as the
values convert.  It shows in how they are distributed: the drift of a column
is the greatest difference between the shares of values up to any point, in a
file and in its area's previous month (the Kolmogorov-Smirnov distance).
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velotrack.functions.names import area_of
from velotrack.schema import TEXT_COLUMNS, TIME_COLUMNS, TRIP_COLUMNS


def _value(name: str) -> Column:
    """A column's value in a form in which all columns sort as they should."""
    text, number = F.lit(None).cast("string"), F.lit(None).cast("double")
    if name in TEXT_COLUMNS:
        text = F.col(name)
    elif name in TIME_COLUMNS:
        number = (F.hour(name) * 3600 + F.minute(name) * 60 + F.second(name)).cast("double")
    else:
        number = F.col(name).cast("double")
    return F.struct(F.lit(name).alias("column_name"), number.alias("number"), text.alias("text"))


def value_counts(rows: DataFrame) -> DataFrame:
    """(key, member, column_name, number, text, n): how often each file holds each value of each trip column."""
    values = rows.select("key", "member", F.explode(F.array(*map(_value, TRIP_COLUMNS))).alias("v")).select("key", "member", "v.*")
    return values.groupBy("key", "member", "column_name", "number", "text").agg(F.count("*").alias("n"))


def previous_files(files: DataFrame) -> DataFrame:
    """(key, member, previous_key, previous_member): the area's latest file of an earlier month.

    The month is in the first six digits of the member's name; of several files the one with the greatest key counts.
    """
    month = F.substring("member", 1, 6).cast("int")
    dated = files.select("key", "member", area_of(F.col("key")).alias("area"), month.alias("month"))
    earlier = dated.select("area", F.struct("month", "key", "member").alias("earlier"))
    found = dated.join(earlier, "area").filter(F.col("earlier.month") < F.col("month"))
    return found.groupBy("key", "member").agg(F.max("earlier").alias("e")).select(
        "key", "member", F.col("e.key").alias("previous_key"), F.col("e.member").alias("previous_member"))


def column_drift(counts: DataFrame) -> DataFrame:
    """Drift of every trip column of every file that has a previous one; ``counts`` comes from ``value_counts``."""
    pairs = previous_files(counts.select("key", "member").distinct())
    before = pairs.select(F.col("previous_key").alias("key"), F.col("previous_member").alias("member"),
                          F.struct("key", "member", "previous_key", "previous_member").alias("pair"), F.lit(0).alias("now"))
    now = pairs.select("key", "member", F.struct("key", "member", "previous_key", "previous_member").alias("pair"), F.lit(1).alias("now"))
    sides = counts.join(before.unionByName(now), ["key", "member"]).groupBy("pair", "column_name", "number", "text").agg(
        F.sum(F.col("n") * F.col("now")).alias("n_now"), F.sum(F.col("n") * (1 - F.col("now"))).alias("n_before"))
    column = Window.partitionBy("pair", "column_name")
    up_to = column.orderBy("number", "text").rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def share(count: str) -> Column:
        return F.sum(count).over(up_to) / F.sum(count).over(column)

    return sides.select("pair", "column_name", F.abs(share("n_now") - share("n_before")).alias("apart")).groupBy(
        "pair", "column_name").agg(F.max("apart").alias("drift")).select(
        "pair.key", "pair.member", "column_name", "pair.previous_key", "pair.previous_member", "drift")

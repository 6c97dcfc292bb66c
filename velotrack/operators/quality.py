"""Data-quality audits of stored trips and of monthly exports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velotrack.functions.convert import parse_time, year_month
from velotrack.functions.csvfields import strip_one_cr
from velotrack.functions.names import basename, leading_month
from velotrack.operators import ingest
from velotrack.schema import TRIP_COLUMNS


def outlier_reason() -> F.Column:
    """First implausibility of a trip row, else null."""
    elapsed = F.timestamp_diff("SECOND", F.col("starttime"), F.col("stoptime"))
    return (
        F.when(F.col("stoptime") < F.col("starttime"), F.lit("stop_before_start"))
        .when(F.col("tripduration") == 0, F.lit("zero_duration"))
        .when(F.col("tripduration") >= 86400, F.lit("over_one_day"))
        .when(F.abs(elapsed - F.col("tripduration")) > 1, F.lit("duration_mismatch"))
    )


def long_trip_outliers(trips: DataFrame) -> DataFrame:
    """Rows whose times or durations cannot be right, with the reason."""
    flagged = trips.select(
        "bike_id", "starttime", "stoptime", "tripduration", "start_station_id",
        outlier_reason().alias("reason"),
    )
    return flagged.filter(F.col("reason").isNotNull())


def duplicate_rows(trips: DataFrame) -> DataFrame:
    """Distinct rows stored more than once, with their number of copies."""
    return (
        trips.groupBy(*TRIP_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") > 1)
    )


def reconciliation(keys: DataFrame, unpacked: DataFrame, stored: DataFrame) -> DataFrame:
    """Compare the valid rows of exports with what the stored table holds of them.

    ``unpacked`` has the members' lines and one verdict per archive, as
    ``archives.unpack_members`` gives them.  Rows match on all trip columns and
    each occurrence matches at most one on the other side.  An export that is
    absent or unreadable has null counts, except for its stored rows.
    """
    readable = unpacked.filter("line_no = 0 and line is null").select("key", F.lit(True).alias("readable"))
    records = ingest.positional_records(unpacked.filter("line_no > 0"), "key")
    exported = ingest.valid_rows(records, "key").select("key", *TRIP_COLUMNS, F.lit(1).alias("e"), F.lit(0).alias("s"))
    held = stored.select(F.col("src_key").alias("key"), *TRIP_COLUMNS, F.lit(0).alias("e"), F.lit(1).alias("s"))
    rows = exported.union(held).groupBy("key", *TRIP_COLUMNS).agg(F.sum("e").alias("e"), F.sum("s").alias("s"))
    counts = rows.groupBy("key").agg(
        F.sum("e").alias("export_rows"), F.sum("s").alias("stored_rows"),
        F.sum(F.greatest(F.col("e") - F.col("s"), F.lit(0))).alias("missing_rows"),
        F.sum(F.greatest(F.col("s") - F.col("e"), F.lit(0))).alias("surplus_rows"),
    )
    joined = keys.join(counts, "key", "left").join(readable, "key", "left")

    def count(name: str) -> F.Column:
        return F.coalesce(F.col(name), F.lit(0)).cast("long")

    return joined.select(
        "key", F.when(F.col("readable"), count("export_rows")).alias("export_rows"), count("stored_rows").alias("stored_rows"),
        *[F.when(F.col("readable"), count(name)).alias(name) for name in ("missing_rows", "surplus_rows")])


def monthly_exports(lines: DataFrame) -> DataFrame:
    """Lines of monthly exports: basename starts with six digits."""
    return lines.filter(F.col("key").endswith(".zip") & basename(F.col("key")).rlike(r"^[0-9]{6}"))


def judged_texts(lines: DataFrame, by_text: bool = True) -> DataFrame:
    """Lines of each export judged as records, valid or rejected.

    Columns: key, empty (line empty after one CR is removed), record (a data
    line that is not empty), c (lines in the group), reject_column (null
    for valid records and for non-records) and the converted start time.
    Every export appears because its header line is kept.

    With ``by_text`` lines are grouped by text first, so exact repeats are
    counted (one group per distinct record) and judged once; that shuffles
    the texts.  Without it every line is judged where it was read (c = 1)
    and only the small per-export aggregates of the caller are shuffled.
    """
    text = strip_one_cr(F.col("line"))
    is_record = (F.col("line_no") > 1) & (text != "")
    shaped_lines = monthly_exports(lines).select(
        "key", (text == "").alias("empty"), F.when(is_record, text).alias("text")
    )
    if by_text:
        grouped = shaped_lines.groupBy("key", "empty", "text").agg(F.count(F.lit(1)).alias("c"))
    else:
        grouped = shaped_lines.withColumn("c", F.lit(1).cast("bigint"))
    shaped = grouped.withColumn("record", F.col("text").isNotNull()).withColumn(
        "line", F.coalesce("text", F.lit(""))
    )
    fields = ingest.record_fields(shaped, "line", ["key", "empty", "record", "c"])
    return fields.select(
        "key", "empty", "record", "c",
        F.when(F.col("record"), ingest.reject_column()).alias("reject_column"),
        parse_time(F.col("starttime")).alias("starttime"),
    )


def late_rows(lines: DataFrame) -> DataFrame:
    """Per export: valid rows starting inside, before and after its month."""
    judged = judged_texts(lines, by_text=False)
    ym = leading_month(basename(F.col("key")))
    row_ym = year_month(F.col("starttime"))
    valid = F.col("record") & F.col("reject_column").isNull()

    def total(cond):
        return F.sum(F.when(cond, F.col("c")).otherwise(0)).cast("bigint")

    return judged.groupBy("key").agg(
        total(valid).alias("valid_rows"),
        total(valid & (row_ym == ym)).alias("in_month"),
        total(valid & (row_ym < ym)).alias("earlier"),
        total(valid & (row_ym > ym)).alias("later"),
    ).select("key", ym.alias("ym"), "valid_rows", "in_month", "earlier", "later")


def file_quality(lines: DataFrame) -> DataFrame:
    """Per export: lines, empty lines, records, valid, rejected, repeats."""
    judged = judged_texts(lines)
    rec = F.col("record")

    def total(value, cond):
        return F.sum(F.when(cond, value).otherwise(0)).cast("bigint")

    return judged.groupBy("key").agg(
        F.sum("c").cast("bigint").alias("lines"),
        total(F.col("c"), F.col("empty")).alias("empty_lines"),
        total(F.col("c"), rec).alias("records"),
        total(F.col("c"), rec & F.col("reject_column").isNull()).alias("valid_rows"),
        total(F.col("c"), rec & F.col("reject_column").isNotNull()).alias("rejected_rows"),
        total(F.col("c") - 1, rec).alias("repeated_records"),
    )


def reject_reasons(lines: DataFrame) -> DataFrame:
    """Per export and failing column, the number of rejected records."""
    judged = judged_texts(lines, by_text=False)
    rejected = ingest.rows_where(judged, F.col("reject_column").isNotNull(), ["key", "reject_column", "c"])
    return rejected.groupBy("key", "reject_column").agg(F.sum("c").cast("bigint").alias("rejected"))


# Reference SQL (DuckDB dialect) over a ``trips`` table.
LONG_TRIP_OUTLIERS_SQL = """
select bike_id, starttime, stoptime, tripduration, start_station_id, reason from (
  select *, case
    when stoptime < starttime then 'stop_before_start'
    when tripduration = 0 then 'zero_duration'
    when tripduration >= 86400 then 'over_one_day'
    when abs(date_diff('second', starttime, stoptime) - tripduration) > 1 then 'duration_mismatch'
  end as reason from trips)
where reason is not null
"""

DUPLICATE_ROWS_SQL = """
select *, count(*) as copies from trips
group by all having count(*) > 1
"""

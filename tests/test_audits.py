"""Per-export audits against plain row-by-row versions."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from velotrack import jobs
from velotrack.functions.csvfields import strip_one_cr
from velotrack.operators import ingest, quality
from velotrack.sources import archives as bucket
from velotrack.sources.tables import read_table


def test_export_audits_match_row_by_row(spark, data_dir):
    d = str(data_dir / "sf0.01")
    lines = bucket.expand_members(read_table(spark, d, "archives"))
    lines = lines.filter(F.col("key").rlike(r"/[0-9]{6}[^/]*\.zip$")).cache()
    recs = ingest.positional_records(lines, "key")
    verdicts = ingest.row_verdicts(recs, "key")

    text = lines.filter("line_no > 1").withColumn("t", strip_one_cr(F.col("line"))).filter("t != ''")
    first = Window.partitionBy("key", "t").orderBy("line_no")
    repeats = text.withColumn("rn", F.row_number().over(first)).groupBy("key").agg(
        F.sum(F.when(F.col("rn") > 1, 1).otherwise(0)).alias("repeated_records"))
    plain = (
        lines.groupBy("key").agg(
            F.count("*").alias("lines"),
            F.count(F.when(strip_one_cr(F.col("line")) == "", 1)).alias("empty_lines"))
        .join(verdicts.groupBy("key").agg(
            F.count("*").alias("records"),
            F.count(F.when(F.col("valid"), 1)).alias("valid_rows"),
            F.count(F.when(~F.col("valid"), 1)).alias("rejected_rows")), "key", "left")
        .join(repeats, "key", "left").na.fill(0)
    )
    got = jobs.file_quality_report(spark, d)
    assert got.exceptAll(plain.select(got.columns)).count() == 0
    assert plain.select(got.columns).exceptAll(got).count() == 0

    reasons = verdicts.filter(~F.col("valid")).groupBy("key", "reject_column").agg(
        F.count("*").alias("rejected"))
    got = jobs.reject_reasons_by_column(spark, d)
    assert got.exceptAll(reasons).count() == 0 and reasons.exceptAll(got).count() == 0

    month = F.substring(F.regexp_extract("key", "([^/]*)$", 1), 1, 6).cast("int")
    valid = ingest.valid_rows(recs, "key").withColumn("ym", month).withColumn(
        "rym", F.year("starttime") * 100 + F.month("starttime"))
    late = valid.groupBy("key", "ym").agg(
        F.count("*").alias("valid_rows"),
        F.count(F.when(F.col("rym") == F.col("ym"), 1)).alias("in_month"),
        F.count(F.when(F.col("rym") < F.col("ym"), 1)).alias("earlier"),
        F.count(F.when(F.col("rym") > F.col("ym"), 1)).alias("later"))
    got = jobs.late_row_report(spark, d)
    assert got.exceptAll(late.select(got.columns)).count() == 0
    assert late.select(got.columns).exceptAll(got).count() == 0


def test_rejects_are_found_with_one_split_of_each_line(spark):
    lines = spark.createDataFrame([("area-x/202405-tripfeed.csv.zip", 2, "1,x")], "key string, line_no long, line string")
    for found in (quality.reject_reasons(lines), ingest.rejected_rows(ingest.positional_records(lines, "key"), "key")):
        assert found._jdf.queryExecution().optimizedPlan().toString().count("regexp_extract_all") == 1
        assert [r.reject_column for r in found.collect()] == ["starttime"]

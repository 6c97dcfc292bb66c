"""Positional CSV parsing, typed conversion and the valid/reject split."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from velotrack.operators import ingest, reports

PATH = "staging/area-00/201901-tripfeed.csv"

# A made-up month of trips with one problem per row; bike_id is the case number.
DIRTY_MONTH = [
    '"dur","start","stop","s id","s name","s lat","s lon","e id","e name","e lat","e lon","bike","user","born","g"',
    "100,2019-01-01 00:00:00.0010,2019-01-01 00:01:40.0010,1,Alder St,40.7,-74.0,2,Birch Ave,40.8,-73.9,1,Subscriber,1980,1",
    "101,2019-01-01 23:59:59.9990,2019-01-02 00:01:40.9990,1,Alder St,40.7,-74.0,2,Birch Ave,40.8,-73.9,2,Subscriber,1981,1",
    '101,2019-01-01 08:00:00.1,2019-01-01 08:01:41.1,3,"Pier ""A"", North",40.6,-74.1,2,Birch Ave,40.8,-73.9,3,Customer,,2',
    "102,2019-1-1 9:00:00.123456,2019-01-01 09:01:42.123456,1,Alder St,40.7,-74.0,2,Birch Ave,40.8,-73.9,4,Customer,NULL,2",
    "90061,2019-01-31 10:00:00.0,2019-02-01 11:01:01.0,1,Alder St,40.7,-74.0,2,Birch Ave,40.8,-73.9,5,Customer,1969,0,extra",
    "600,2019-03-10 02:30:00.5,2019-03-10 02:40:00.5,1,Alder St,40.7,-74.0,2,Birch Ave,40.8,-73.9,6,Subscriber,1990,1",
    "700,2018-01-15 12:00:00.0,2018-01-15 12:11:40.0,1,Alder St,40.7,-74.0,2,Birch Ave,40.8,-73.9,7,Subscriber,1990,1",
    "",
    "300,2019-01-02 10:00:00.0,2019-01-02 10:05:00.0,NULL,NULL,40.7,-74.0,2,Birch Ave,40.8,-73.9,8,Subscriber,1990,1",
    "300,2019-01-02 10:00:00,2019-01-02 10:05:00.0,1,Alder St,40.7,-74.0,2,Birch Ave,40.8,-73.9,9,Subscriber,1990,1",
    "3.0,2019-01-02 10:00:00.0,2019-01-02 10:00:03.0,1,Alder St,40.7,-74.0,2,Birch Ave,40.8,-73.9,10,Subscriber,1990,1",
    "300,2019-01-02 10:00:00.0,2019-01-02 10:05:00.0,1,Alder St,40.7,-74.0,2,Birch Ave,40.8,-73.9,11,Subscriber",
    "-5,2019-01-02 10:00:00.0,2019-01-02 09:59:55.0,1,Alder St,40.7,-74.0,2,Birch Ave,40.8,-73.9,12,Subscriber,1990,1",
    "300,2019-01-02 10:00:00.0,2019-02-30 10:05:00.0,1,Alder St,40.7,-74.0,2,Birch Ave,40.8,-73.9,13,Subscriber,1990,1",
    "300,2019-01-02 10:00:00.0,2019-01-02 10:05:00.0,1,Alder St,40.7,-74.0,2,Birch Ave,,-73.9,14,Subscriber,1990,1",
]

EXPECTED_REJECTS = {
    10: "start_station_id",
    11: "starttime",
    12: "tripduration",
    13: "gender",
    14: "tripduration",
    15: "stoptime",
    16: "end_station_lat",
}


def lines_df(spark, lines, path=PATH):
    return spark.createDataFrame(
        [(path, i + 1, line) for i, line in enumerate(lines)], "path string, line_no bigint, line string"
    )


def records(spark, lines):
    return ingest.positional_records(lines_df(spark, lines))


def test_dirty_month_split(spark):
    verdicts = {r.line_no: r for r in ingest.row_verdicts(records(spark, DIRTY_MONTH)).collect()}
    assert 9 not in verdicts and 1 not in verdicts
    assert {n for n, r in verdicts.items() if r.valid} == {2, 3, 4, 5, 6, 7, 8}
    assert {n: r.reject_column for n, r in verdicts.items() if not r.valid} == EXPECTED_REJECTS


def test_valid_rows_types_and_text(spark):
    rows = {r.bike_id: r for r in ingest.valid_rows(records(spark, DIRTY_MONTH)).collect()}
    assert rows[1].starttime == dt.datetime(2019, 1, 1, 0, 0, 0)
    assert rows[2].starttime == dt.datetime(2019, 1, 1, 23, 59, 59)
    assert rows[3].start_station_name == 'Pier "A", North' and rows[3].birthyear == ""
    assert rows[4].starttime == dt.datetime(2019, 1, 1, 9, 0, 0) and rows[4].birthyear == "NULL"
    # 02:30 does not exist in New York on that day; a zone-less time keeps it.
    assert rows[6].starttime == dt.datetime(2019, 3, 10, 2, 30, 0)


def test_rejects_keep_raw_fields(spark):
    rej = {r.line_no: r for r in ingest.rejected_rows(records(spark, DIRTY_MONTH)).collect()}
    assert rej[13].gender is None and rej[13].usertype == "Subscriber"
    assert rej[12].tripduration == "3.0"
    assert all(r.src_month == 201901 for r in rej.values())


def test_reports_of_dirty_month(spark):
    trips = ingest.valid_rows(records(spark, DIRTY_MONTH))
    jan = reports.month_filter(trips, "2019-01-01")
    full = [tuple(r) for r in reports.daily_gender_summary(jan).collect()]
    assert full == [
        (dt.date(2019, 1, 1), 1, 100.0, "00:01:40", 2),
        (dt.date(2019, 1, 1), 2, 102.0, "00:01:42", 2),
        (dt.date(2019, 1, 31), 0, 90061.0, "01:01:01", 1),
    ]
    avg = [tuple(r) for r in reports.daily_avg_duration(jan).collect()]
    assert avg == [(dt.date(2019, 1, 1), 101.0, "00:01:41"), (dt.date(2019, 1, 31), 90061.0, "01:01:01")]
    count = [tuple(r) for r in reports.daily_trip_count(jan).collect()]
    assert count == [(dt.date(2019, 1, 1), 4), (dt.date(2019, 1, 31), 1)]


def test_csv_field_rules(spark):
    lines = [
        "header",
        '"a""b","x,y", spaced ,"unclosed,rest',
        "   ",
        "one\r",
        '"q"tail,,',
        "\r",
    ]
    recs = {r.line_no: r for r in records(spark, lines).collect()}
    r2 = recs[2]
    assert (r2.n_fields, r2.tripduration, r2.starttime, r2.stoptime, r2.start_station_id) == (
        4, 'a"b', "x,y", " spaced ", "unclosed,rest"
    )
    assert recs[3].n_fields == 1 and recs[3].tripduration == "   "
    assert recs[4].tripduration == "one" and recs[4].starttime is None
    assert recs[5].n_fields == 3 and recs[5].tripduration == "qtail" and recs[5].starttime == ""
    assert 6 not in recs


def test_number_and_time_rules(spark):
    from velotrack.functions.convert import parse_float, parse_time, parse_uint32

    df = spark.createDataFrame(
        [(" +42 ", "4294967295", "4294967296", "1e3", "-.5", "1d", "2024-02-29 23:59:59.1",
          "2023-02-29 10:00:00.1", "2024-01-01T10:00:00.1", "2024-01-01 10:00:00.1234567")],
        "a string, b string, c string, d string, e string, f string, g string, h string, i string, j string",
    )
    r = df.select(
        parse_uint32(F.col("a")), parse_uint32(F.col("b")), parse_uint32(F.col("c")),
        parse_float(F.col("d")), parse_float(F.col("e")), parse_float(F.col("f")),
        parse_time(F.col("g")), parse_time(F.col("h")), parse_time(F.col("i")), parse_time(F.col("j")),
    ).first()
    assert tuple(r) == (42, 4294967295, None, 1000.0, -0.5, None,
                        dt.datetime(2024, 2, 29, 23, 59, 59), None, None, None)
    edge = spark.createDataFrame(
        [("2024-01-01 10:00:60.1",), ("2024-01-01 24:00:00.1",), ("2024-1-5 3:4:5.1",),
         ("2024-13-01 10:00:00.1",), (" 2024-01-01 10:00:00.1",)],
        "t string",
    )
    got = [r[0] for r in edge.select(parse_time(F.col("t"))).collect()]
    assert got == [None, None, dt.datetime(2024, 1, 5, 3, 4, 5), None, None]


def test_valid_plus_rejected_is_all_records(spark, data_dir):
    staged = spark.read.parquet(str(data_dir / "odd" / "staged_lines.parquet"))
    recs = ingest.positional_records(staged)
    total = recs.count()
    assert ingest.valid_rows(recs).count() + ingest.rejected_rows(recs).count() == total


@pytest.mark.parametrize("startdate", ["2024-03-15", "2023-12-01", "2024-02-29", "2030-01-01"])
def test_month_filter_sql_equals_dataframe_filter(spark, data_dir, startdate):
    trips = spark.read.parquet(str(data_dir / "odd" / "trips.parquet"))
    by_sql = reports.month_filter_sql(trips, startdate)
    by_df = reports.month_filter(trips, startdate)
    assert by_sql.exceptAll(by_df).count() == 0 and by_df.exceptAll(by_sql).count() == 0
    plan = by_sql._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(starttime" in plan and "LessThan(starttime" in plan


def test_month_filter_sql_rejects_bad_parameter(spark, data_dir):
    trips = spark.read.parquet(str(data_dir / "odd" / "trips.parquet"))
    with pytest.raises(ValueError):
        reports.month_filter_sql(trips, "March 2024")


def test_quoted_fast_split_matches_general_split(spark):
    import random

    from velotrack.functions.csvfields import raw_fields, split_csv_line, unquote

    rnd = random.Random(7)

    def field():
        return "".join(rnd.choice('ab ,"') for _ in range(rnd.randrange(4)))

    lines = []
    for _ in range(3000):
        fields = [field() for _ in range(rnd.randrange(1, 6))]
        if rnd.random() < 0.6:
            lines.append(",".join('"' + f.replace('"', "") + '"' for f in fields))
        else:
            lines.append(",".join(fields))
    lines += ['""', '"",""', '","', '"a"",""b"', '"a","b', 'a","b"']
    df = spark.createDataFrame([(s,) for s in lines], "line string")
    got = df.select(
        "line",
        split_csv_line(F.col("line")).alias("fast"),
        F.transform(raw_fields(F.col("line")), unquote).alias("general"),
    ).collect()
    bad = [r.line for r in got if r.fast != r.general]
    assert bad == []

"""A small made-up export bucket for pipeline tests."""

import datetime as dt
import io
import zipfile

HEADER = '"d","s","e","sid","sn","sla","slo","eid","en","ela","elo","b","u","y","g"'


def row(dur, start, stop, bike, gender=1, sid=1, eid=2):
    return (f'"{dur}","{start}","{stop}","{sid}","Alder St","40.5","-74.0","{eid}",'
            f'"Birch Ave","40.6","-74.1","{bike}","Subscriber","1980","{gender}"')


def make_zip(members: dict[str, str]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for name, text in members.items():
            zf.writestr(name, text)
    return buf.getvalue()


def export(ym: str, lines: list[str], junk: bool = False, crlf: bool = False) -> bytes:
    sep = "\r\n" if crlf else "\n"
    members = {f"{ym}-tripfeed.csv": sep.join([HEADER, *lines]) + sep}
    if junk:
        members[f"__MACOSX/._{ym}-tripfeed.csv"] = "\x00\x05binary"
    return make_zip(members)


def objects():
    t = dt.datetime(2024, 6, 1)
    feb = export("202402", [
        row(100, "2024-02-01 10:00:00.1", "2024-02-01 10:01:40.1", 11),
        row(200, "2024-01-31 23:50:00.5", "2024-01-31 23:53:20.5", 12),
        row(200, "2024-01-31 23:50:00.5", "2024-01-31 23:53:20.5", 12),
        row(-1, "2024-02-02 10:00:00.1", "2024-02-02 10:01:40.1", 13),
    ], junk=True)
    apr = export("202404", [
        row(300, "2024-04-05 08:00:00.25", "2024-04-05 08:05:00.25", 21, gender=2),
        row(400, "2024-04-06 08:00:00", "2024-04-06 08:06:40.0", 22),
    ], crlf=True)
    jan = export("202401", [row(50, "2024-01-03 10:00:00.1", "2024-01-03 10:00:50.1", 31)])
    return [
        ("area-x/202401-tripfeed.csv.zip", jan, t),
        ("area-x/202402-tripfeed.csv.zip", feb, t),
        ("area-x/202404-tripfeed.csv.zip", apr, t),
        ("area-x/JC-202402-tripfeed.csv.zip", feb, t),
        ("area-x/202312-tripfeed.csv.zip", jan, t),
        ("index.html", b"<html></html>", t),
    ]


def archives_df(spark, objs):
    rows = [(k, len(c), ts, "etag", bytearray(c)) for k, c, ts in objs]
    return spark.createDataFrame(
        rows, "key string, size bigint, last_modified timestamp_ntz, etag string, content binary"
    )


def markers_df(spark):
    return spark.createDataFrame(
        [("logs/area-x/202401-tripfeed.log", "Success", dt.datetime(2024, 2, 10))],
        "key string, body string, last_modified timestamp_ntz",
    )


def legacy_trips(spark):
    from velotrack.operators import ingest
    lines = spark.createDataFrame(
        [("staging/area-x/202401-tripfeed.csv", 1, HEADER),
         ("staging/area-x/202401-tripfeed.csv", 2,
          row(50, "2024-01-03 10:00:00.1", "2024-01-03 10:00:50.1", 31))],
        "path string, line_no bigint, line string",
    )
    from velotrack.schema import TRIP_COLUMNS
    return ingest.valid_rows(ingest.positional_records(lines)).select(*TRIP_COLUMNS)

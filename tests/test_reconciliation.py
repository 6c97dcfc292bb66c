"""Stored rows against the exports they came from."""

import datetime as dt
import io
import zipfile

from bucket import archives_df, export, row
from pyspark.sql import functions as F

from velotrack import jobs
from velotrack.operators import ingest, quality
from velotrack.sources import archives

FEB, MAR, GONE = (f"area-x/20240{m}-tripfeed.csv.zip" for m in (2, 3, 4))


def test_missing_surplus_and_unreadable(spark, tmp_path):
    first, second = (row(100, "2024-02-01 10:00:00.1", "2024-02-01 10:01:40.1", bike) for bike in (1, 2))
    files = archives_df(spark, [(FEB, export("202402", [first, first, second]), dt.datetime(2024, 3, 1)),
                                (MAR, b"damaged for the test", dt.datetime(2024, 4, 1))])
    unpacked = archives.unpack_members(files, str(tmp_path)).persist()
    unpacked.count()
    with zipfile.ZipFile(io.BytesIO(files.filter(F.col("key") == FEB).first().content)) as member:
        assert (tmp_path / "area-x/202402-tripfeed.csv").read_bytes() == member.read("202402-tripfeed.csv")
    one, *_ = trips = ingest.valid_rows(ingest.positional_records(unpacked, "key"), "key").orderBy("bike_id").collect()
    assert len(trips) == 3
    # The table holds bike 1's trip three times, bike 2's never, and one row of an export that is gone.
    kept = [(*one[2:], key) for key in (FEB, FEB, FEB, GONE)]
    names = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in ingest.valid_rows(
        ingest.positional_records(unpacked, "key"), "key").schema.fields[2:])
    stored = spark.createDataFrame(kept, names + ", src_key string")
    keys = spark.createDataFrame([(k,) for k in (FEB, MAR, GONE)], "key string")
    got = {r[0]: tuple(r)[1:] for r in quality.reconciliation(keys, unpacked, stored).collect()}
    assert got == {FEB: (3, 3, 1, 1), MAR: (None, 0, None, None), GONE: (None, 1, None, None)}


def test_counts_balance_on_stored_tables(spark, data_dir):
    rows = jobs.load_reconciliation(spark, f"{data_dir}/sf0.001").collect()
    known = [r for r in rows if r.export_rows is not None]
    assert known and all(r.export_rows - r.missing_rows == r.stored_rows - r.surplus_rows for r in known)
    assert sum(r.stored_rows for r in rows) == spark.read.parquet(f"{data_dir}/sf0.001/loaded_trips.parquet").count()

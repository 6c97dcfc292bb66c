import math

import duckdb
import pandas as pd


def duck(data_dir, sql: str, tables=("trips", "archives", "run_markers", "staged_lines", "station_versions")) -> pd.DataFrame:
    con = duckdb.connect()
    for t in tables:
        con.execute(f"create view {t} as select * from read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return int(v) if v.is_integer() else round(v, 6)
    if v is pd.NaT:
        return None
    if hasattr(v, "to_pydatetime"):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "item"):
        return v.item()
    return v


def rows(df: pd.DataFrame) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in df.itertuples(index=False, name=None)]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def same_rows(spark_df, duck_df: pd.DataFrame) -> tuple[bool, str]:
    from pyspark.sql import types as T

    left = spark_df.toPandas()
    duck_df = duck_df.copy()
    for field in spark_df.schema.fields:
        if isinstance(field.dataType, T.DateType) and field.name in duck_df:
            duck_df[field.name] = pd.to_datetime(duck_df[field.name]).dt.date
            left[field.name] = pd.to_datetime(left[field.name]).dt.date
    assert list(left.columns) == list(duck_df.columns), (list(left.columns), list(duck_df.columns))
    a, b = rows(left), rows(duck_df[left.columns])
    if a == b:
        return True, ""
    diff = [x for x in a if x not in b][:3], [x for x in b if x not in a][:3]
    return False, f"{len(a)} vs {len(b)} rows; only spark {diff[0]}; only duckdb {diff[1]}"

"""Order-insensitive comparison of a Spark result with a DuckDB result."""

import datetime as dt
import math

import duckdb
import pandas as pd

LANDING_TABLES = ("landed_files", "order_lines", "text_lines", "job_outages")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in LANDING_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{root}/{t}.parquet'")
    return con


def canon(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return "None"
    if isinstance(v, float):
        if math.isnan(v):
            return "None"
        if v == int(v) and abs(v) < 2 ** 53:
            return str(int(v))
        return repr(round(v, 9))
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        v = pd.Timestamp(v)
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat() if (v.hour or v.minute or v.second or v.microsecond) else v.date().isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "__len__") and not isinstance(v, str):
        return str([canon(x) for x in v])
    if hasattr(v, "item"):
        return canon(v.item())
    return str(v)


def rows(df: pd.DataFrame) -> list[tuple]:
    return sorted(tuple(canon(x) for x in r) for r in df.astype(object).itertuples(index=False))

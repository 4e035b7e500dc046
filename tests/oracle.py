"""Compare a Spark job's result with its reference SQL run on DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = (
    "medicare_data",
    "drug_api_pages",
    "icd_11",
    "icd_11_release",
    "hospital_general_info",
    "outpatient_charges_2011",
    "outpatient_charges_2012",
    "outpatient_charges_2013",
    "inpatient_files",
)


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def _sort_key(row):
    return repr(tuple(float(f"{x:.6g}") if isinstance(x, float) else x for x in row))


def _rows(records):
    return sorted((tuple(_norm(x) for x in r) for r in records), key=_sort_key)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def assert_matches_sql(df, sql: str, data_dir: str, rel_tol: float = 1e-7):
    """Assert equal columns and equal rows (as multisets) on both engines."""
    con = duck(data_dir)
    cur = con.execute(sql)
    expected_cols = [d[0] for d in cur.description]
    expected = _rows(cur.fetchall())
    assert df.columns == expected_cols, (df.columns, expected_cols)
    actual = _rows(spark_rows(df))
    assert len(actual) == len(expected), (len(actual), len(expected))
    for a, e in zip(actual, expected):
        if a != e:
            for x, y in zip(a, e):
                if isinstance(x, float) and isinstance(y, float):
                    assert math.isclose(x, y, rel_tol=rel_tol, abs_tol=1e-9), (a, e)
                else:
                    assert x == y, (a, e)

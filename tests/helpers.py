"""Shared helpers for tests: building input tables and comparing results."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb

BREADCRUMB_SCHEMA = ("msg_id BIGINT, publish_ts TIMESTAMP, event_no_trip BIGINT, event_no_stop BIGINT, "
                     "opd_date STRING, vehicle_id BIGINT, meters BIGINT, act_time BIGINT, "
                     "gps_longitude DOUBLE, gps_latitude DOUBLE, gps_satellites INT, gps_hdop DOUBLE")


def write_tables(spark, tables: dict) -> str:
    """Write ``{name: DataFrame}`` as ``<root>/<name>.parquet`` in a new folder."""
    root = tempfile.mkdtemp(prefix="wayfarer-test-")
    for name, df in tables.items():
        df.coalesce(1).write.parquet(os.path.join(root, f"{name}.parquet"))
    return root


def rows_of(df, order=None):
    rows = [r.asDict(recursive=True) for r in df.collect()]
    if order:
        rows.sort(key=lambda r: tuple((r[k] is None, r[k]) for k in order))
    return rows


def duck(root: str, tables: list[str]):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def close(a, b, rel=1e-9, abs_=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
            return True
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def same_rows(actual: list[tuple], expected: list[tuple], rel=1e-9) -> bool:
    def key(r):
        return tuple((v is None, str(type(v)), round(v, 6) if isinstance(v, float) else v) for v in r)
    a = sorted(actual, key=key)
    e = sorted(expected, key=key)
    if len(a) != len(e):
        return False
    return all(len(x) == len(y) and all(close(p, q, rel) for p, q in zip(x, y)) for x, y in zip(a, e))

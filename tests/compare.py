"""Helpers that compare a Spark result with a DuckDB statement or with rows."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd

TABLES = ["recorder_lines", "recorder_files", "cruise_extracts", "labelled_samples",
          "fault_log", "channel_list", "events"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = f"{data_dir}/{t}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return [_norm(x) for x in v.tolist()]
    if isinstance(v, list):
        return [_norm(x) for x in v]
    if v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, datetime.date):
        return datetime.datetime(v.year, v.month, v.day)
    return v


def _close(a, b, rel=1e-6, abs_=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, list) or isinstance(b, list):
        return (isinstance(a, list) and isinstance(b, list) and len(a) == len(b)
                and all(_close(x, y, rel, abs_) for x, y in zip(a, b)))
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return str(pd.Timestamp(a)) == str(pd.Timestamp(b))
    return a == b


def rows_of(pdf: pd.DataFrame, cols: list[str]) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in pdf[cols].astype(object).itertuples(index=False)]


def assert_same(spark_df, expected: pd.DataFrame, keys: list[str], rel: float = 1e-6) -> None:
    got = spark_df.toPandas()
    cols = [c for c in expected.columns]
    missing = set(cols) - set(got.columns)
    assert not missing, f"missing columns {missing}"
    g = sorted(rows_of(got, cols), key=lambda r: tuple(str(x) for x in r[:len(keys)]))
    e = sorted(rows_of(expected, cols), key=lambda r: tuple(str(x) for x in r[:len(keys)]))
    assert len(g) == len(e), f"row count {len(g)} != {len(e)}"
    order = keys + [c for c in cols if c not in keys]
    gi = {tuple(str(x) for x in r[:len(keys)]): r for r in rows_of(got, order)}
    ei = {tuple(str(x) for x in r[:len(keys)]): r for r in rows_of(expected, order)}
    assert len(gi) == len(g), "duplicate keys in result"
    bad = []
    for k, er in ei.items():
        gr = gi.get(k)
        if gr is None:
            bad.append((k, "missing"))
            continue
        for c, x, y in zip(order, gr, er):
            if not _close(x, y, rel):
                bad.append((k, c, x, y))
    assert not bad, f"{len(bad)} mismatches, first: {bad[:5]}"

"""Compare a Spark result with DuckDB reference SQL, ignoring row order."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd

from pitwall.plans.oracle import duckdb_over, reference_sql


def _normal(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, dt.datetime):
        v = pd.Timestamp(v)
        return v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v
    if isinstance(v, dt.date):
        return pd.Timestamp(v)
    if hasattr(v, "tolist"):
        return _normal(v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_normal(x) for x in v)
    return v


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in pdf[columns].itertuples(index=False, name=None):
        out.append(tuple(_normal(v) for v in rec))
    return out


def _key(row):
    return tuple((v is None, "" if v is None else (round(v, 6) if isinstance(v, float) else str(v))) for v in row)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, columns=None, rel=1e-9, abs_tol=1e-6):
    columns = columns or list(expected.columns)
    missing = [c for c in columns if c not in actual.columns]
    assert not missing, f"missing columns {missing}"
    a = sorted(rows_of(actual, columns), key=_key)
    e = sorted(rows_of(expected, columns), key=_key)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    bad = 0
    first = None
    for ra, re_ in zip(a, e):
        for c, va, ve in zip(columns, ra, re_):
            same = va == ve
            if not same and isinstance(va, (int, float)) and isinstance(ve, (int, float)):
                same = math.isclose(float(va), float(ve), rel_tol=rel, abs_tol=abs_tol)
            if not same:
                bad += 1
                first = first or (c, va, ve, ra, re_)
                break
    assert bad == 0, f"{bad} rows differ; first: {first}"


def check_query(spark, query, name: str, root: str, columns=None):
    """Run ``query(spark, root)`` and compare it with the reference SQL ``name``."""
    actual = query(spark, root).toPandas()
    con = duckdb_over(root)
    expected = con.execute(reference_sql()[name]).df()
    assert_same_rows(actual, expected, columns)
    return actual

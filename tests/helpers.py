"""Comparison helpers: run a Spark report and a DuckDB query over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import pandas as pd

WAREHOUSE_TABLES = (
    "claim_lines", "contracts", "vehicles", "unit_forecasts", "service_prices",
    "coverage_components", "rate_plans", "component_groups", "failure_rates", "planned_cpc",
    "component_costs", "rating_factors",
)


def data_dir(scale: str) -> str:
    """Folder of one scale of the test tables, under ``$TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in WAREHOUSE_TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        return pd.Timestamp(v).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of(records, columns):
    out = []
    for r in records:
        out.append(tuple(_norm(r[c]) for c in columns))
    return out


def _key(row):
    return tuple((0, "") if v is None else
                 (1, round(v, 4)) if isinstance(v, float) else (2, str(v)) for v in row)


def assert_same_rows(spark_df, duck_rel, columns=None, rel_tol=1e-9, abs_tol=1e-6):
    """Both results hold the same multiset of rows (numbers within tolerance)."""
    columns = columns or spark_df.columns
    left = rows_of([r.asDict() for r in spark_df.collect()], columns)
    names = duck_rel.columns
    right = rows_of([dict(zip(names, r)) for r in duck_rel.fetchall()], columns)
    assert len(left) == len(right), f"row counts differ: spark {len(left)} duckdb {len(right)}"
    left.sort(key=_key)
    right.sort(key=_key)
    for a, b in zip(left, right):
        for c, x, y in zip(columns, a, b):
            if isinstance(x, (int, float)) and isinstance(y, (int, float)) \
                    and not isinstance(x, bool):
                assert math.isclose(x, y, rel_tol=rel_tol, abs_tol=abs_tol), (c, a, b)
            else:
                assert x == y, (c, a, b)

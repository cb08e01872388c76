"""Helpers to compare Spark results with reference SQL run on DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

TABLES = ["users", "loans", "repayments", "account_transactions", "support_tickets",
          "adjustments", "repayment_feed", "ticket_status_changes",
          "loan_instalments", "transaction_feed"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def duck_from_frames(frames: dict) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with Spark DataFrames registered as views."""
    con = duckdb.connect()
    for name, df in frames.items():
        table = df.toArrow()
        con.register(f"{name}_arrow", table)
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM {name}_arrow")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 9)
    if isinstance(v, Decimal):
        return Decimal(v).normalize()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__) if x is None else "", x if x is not None else 0)
                 if not isinstance(x, (tuple,)) else (False, "", str(x)) for x in row)


def normalise(rows):
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((v is None, repr(type(v)), str(v)) for v in r))


def close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, (float, Decimal)) and isinstance(b, (float, Decimal)):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same_rows(spark_df, duck_rows, columns=None):
    got = normalise([tuple(r) for r in spark_df.collect()])
    want = normalise(duck_rows)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for i, (g, w) in enumerate(zip(got, want)):
        assert len(g) == len(w), f"row {i}: width {len(g)} != {len(w)}"
        for j, (a, b) in enumerate(zip(g, w)):
            assert close(a, b), f"row {i} col {j} ({(columns or [None] * 99)[j]}): {a!r} != {b!r}\n{g}\n{w}"


def assert_matches_sql(spark_df, con, sql):
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    rows = rel.fetchall()
    assert spark_df.columns == names, f"columns {spark_df.columns} != {names}"
    assert_same_rows(spark_df, rows, names)
    return len(rows)

"""Compare a Spark report with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from pathlib import Path

import duckdb
import pandas as pd

import audiora.plans as plans
from audiora.sources.tables import TABLES

SQL_DIR = Path(plans.__file__).parent / "sql"


def sql_for(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def duck(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return dt.datetime(v.year, v.month, v.day)
    return v


def compare_bag(spark_df, expected: pd.DataFrame, digits: int = 6) -> None:
    """Compare as multisets of rows (for outputs without a key, where rows may repeat)."""
    from collections import Counter

    got = spark_df.toPandas()
    assert sorted(got.columns) == sorted(expected.columns), (list(got.columns), list(expected.columns))
    cols = sorted(expected.columns)

    def bag(df):
        return Counter(
            tuple(round(v, digits) if isinstance(v, float) else v for v in (_norm(r[c]) for c in cols))
            for r in df.to_dict("records")
        )

    assert bag(got) == bag(expected)


def compare(spark_df, expected: pd.DataFrame, keys: list[str], rel: float = 1e-6, abs_tol: float = 1e-6) -> None:
    got = spark_df.toPandas()
    assert sorted(got.columns) == sorted(expected.columns), (list(got.columns), list(expected.columns))
    assert len(got) == len(expected), f"rows: spark {len(got)} vs sql {len(expected)}"

    def index(df):
        out = {}
        for rec in df.to_dict("records"):
            k = tuple(_norm(rec[c]) for c in keys)
            assert k not in out, f"duplicate key {k}"
            out[k] = {c: _norm(v) for c, v in rec.items()}
        return out

    g, e = index(got), index(expected)
    assert set(g) == set(e), f"key mismatch: {list(set(g) ^ set(e))[:5]}"
    for k, row in e.items():
        for c, ev in row.items():
            gv = g[k][c]
            if isinstance(ev, float) or isinstance(gv, float):
                if ev is None or gv is None:
                    assert ev is None and gv is None, (k, c, gv, ev)
                else:
                    assert math.isclose(float(gv), float(ev), rel_tol=rel, abs_tol=abs_tol), (k, c, gv, ev)
            else:
                if hasattr(ev, "__iter__") and not isinstance(ev, str):
                    ev, gv = list(ev), list(gv)
                assert gv == ev, (k, c, gv, ev)

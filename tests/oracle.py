"""Compare a Spark result with independent DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLE_NAMES = ("mail_templates", "mail_corpus", "model_responses", "env_log", "client_log", "landing_lines")


def duck(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLE_NAMES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v, places):
    if v is None:
        return None
    if hasattr(v, "asDict"):
        return tuple(sorted((k, _norm(x, places)) for k, x in v.asDict().items()))
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, places) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if hasattr(v, "tolist") and getattr(v, "ndim", 0) > 0:
        return tuple(_norm(x, places) for x in v.tolist())
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item(), places)
        except (ValueError, AttributeError):
            pass
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, places)) for k, x in v.items()))
    if isinstance(v, pd.Timestamp):
        return v.date().isoformat()
    if hasattr(v, "isoformat"):
        return v.isoformat()[:10] if len(v.isoformat()) >= 10 else v.isoformat()
    return v


def rows(pdf: pd.DataFrame, places: int):
    out = []
    for rec in pdf.astype(object).where(pdf.notna(), None).itertuples(index=False):
        out.append(tuple(_norm(v, places) for v in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def _pick(got, want, any_of):
    """Columns in ``any_of`` hold, in the SQL result, the list of acceptable values; adopt Spark's if allowed."""
    if not any_of:
        return want
    key = [want.columns[0]]
    merged = want.merge(got[key + list(any_of)], on=key, how="left", suffixes=("", "__got"))
    for c in any_of:
        def choose(row):
            cands = row[c]
            cands = [] if cands is None or (not hasattr(cands, "__len__")) else list(cands)
            g = row[c + "__got"]
            g = None if g is None or (isinstance(g, float) and math.isnan(g)) else g
            if not cands:
                return None
            return g if g in cands else ("not-allowed", g, tuple(cands))
        merged[c] = merged.apply(choose, axis=1)
    return merged[list(want.columns)]


def assert_same(spark_df, tables_dir: str, sql: str, places: int = 6, ordered: bool = False, any_of=(),
                tol: float = 2e-6):
    got_pdf = spark_df.toPandas()
    want_pdf = _pick(got_pdf, duck(tables_dir, sql), any_of)
    assert list(got_pdf.columns) == list(want_pdf.columns), (list(got_pdf.columns), list(want_pdf.columns))
    if ordered:
        g = [tuple(_norm(v, places) for v in r) for r in got_pdf.astype(object).where(got_pdf.notna(), None)
             .itertuples(index=False)]
        w = [tuple(_norm(v, places) for v in r) for r in want_pdf.astype(object).where(want_pdf.notna(), None)
             .itertuples(index=False)]
        assert len(g) == len(w), (len(g), len(w))
        assert all(_close(a, b, tol) for a, b in zip(g, w)), [(a, b) for a, b in zip(g, w) if not _close(a, b, tol)][:5]
        return
    g, w = rows(got_pdf, places), rows(want_pdf, places)
    assert len(g) == len(w), (len(g), len(w))
    diff = [(a, b) for a, b in zip(g, w) if not _close(a, b, tol)]
    assert not diff, diff[:5]


def _close(a, b, tol):
    if isinstance(a, float) and isinstance(b, float):
        return abs(a - b) <= tol
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b

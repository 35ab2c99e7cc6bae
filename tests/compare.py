"""Result comparison between Spark and DuckDB, as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd

BASE_TABLES = ["price_ticks", "pipeline_runs", "run_events", "market_snapshots", "assets"]


def duckdb_result(sql: str, root: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in BASE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con.execute(sql).to_arrow_table().to_pandas(date_as_object=True)


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime().isoformat(sep=" ")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if v is pd.NaT:
        return None
    if isinstance(v, (bool,)):
        return bool(v)
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, int):
        return v
    return v


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in pdf.itertuples(index=False, name=None):
        out.append(tuple(_norm(None if (not isinstance(x, (list, dict, str)) and pd.isna(x) is True) else x) for x in rec))
    return out


def _sort_key(row):
    return tuple((0, "") if v is None else (1, f"{v:.6g}") if isinstance(v, float) else (1, str(v)) for v in row)


def same_rows(left: list[tuple], right: list[tuple], ordered: bool = False, rel: float = 1e-9) -> str | None:
    """None when equal as multisets (or sequences), else a description."""
    if len(left) != len(right):
        return f"row counts differ: {len(left)} vs {len(right)}"
    if not ordered:
        left, right = sorted(left, key=_sort_key), sorted(right, key=_sort_key)
    for i, (a, b) in enumerate(zip(left, right)):
        if len(a) != len(b):
            return f"row {i}: widths differ"
        for x, y in zip(a, b):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    if x is not y:
                        return f"row {i}: {a} vs {b}"
                elif not math.isclose(float(x), float(y), rel_tol=rel, abs_tol=1e-9):
                    return f"row {i}: {a} vs {b}"
            elif x != y:
                return f"row {i}: {a} vs {b}"
    return None

"""Straightforward single-process versions of the ingest rules, used only
to check the Spark jobs on small inputs."""

from __future__ import annotations

import json

import pandas as pd


def _coins(payload):
    try:
        arr = json.loads(payload)
    except (ValueError, TypeError):
        return None
    return arr if isinstance(arr, list) else None


def normalized_rows(snap: pd.DataFrame) -> list[dict]:
    out = []
    for r in snap.itertuples():
        if r.http_status != 200:
            continue
        coins = _coins(r.payload)
        if coins is None:
            continue
        for c in coins:
            sym = c.get("symbol", "")
            price = c.get("current_price", 0.0)
            out.append(
                {
                    "landing_id": r.landing_id,
                    "symbol": sym.upper() if isinstance(sym, str) else None,
                    "name": c.get("name", ""),
                    "current_price": None if price is None else float(price),
                    "extracted_at": r.extracted_at,
                }
            )
    return out


def sequential_ingest(snap: pd.DataFrame, stored_keys: set) -> dict:
    """landing_id -> (status, records) applying landings one at a time."""
    keys = set(stored_keys)
    result = {}
    for r in snap.sort_values(["received_at", "landing_id"]).itertuples():
        if r.http_status != 200:
            result[r.landing_id] = ("failed", 0)
            continue
        coins = _coins(r.payload)
        if coins is None:
            result[r.landing_id] = ("failed", 0)
            continue
        rows = normalized_rows(pd.DataFrame([r._asdict()]))
        ok = True
        seen = set()
        for row in rows:
            k = (row["symbol"], row["extracted_at"])
            if row["symbol"] is None or row["name"] is None or row["current_price"] is None:
                ok = False
            elif len(row["symbol"]) > 20 or len(row["name"]) > 100:
                ok = False
            if row["symbol"] is not None and (k in seen or k in keys):
                ok = False
            seen.add(k)
        if ok:
            keys |= {k for k in seen}
            result[r.landing_id] = ("success", len(rows))
        else:
            result[r.landing_id] = ("failed", 0)
    return result


def parse_failures(snap: pd.DataFrame) -> set:
    out = set()
    for r in snap.itertuples():
        if r.http_status != 200:
            out.add((r.landing_id, "http_error"))
        elif _coins(r.payload) is None:
            out.add((r.landing_id, "not_array"))
    return out


def batch_violations(rows: list[dict], stored_keys: set) -> dict:
    """(landing_id, violation) -> violating row count over one batch."""
    from collections import Counter

    keys = Counter((r["symbol"], r["extracted_at"]) for r in rows if r["symbol"] is not None)
    out: Counter = Counter()
    for r in rows:
        k = (r["symbol"], r["extracted_at"])
        if r["symbol"] is None or r["name"] is None or r["current_price"] is None:
            out[(r["landing_id"], "not_null")] += 1
        if (r["symbol"] is not None and len(r["symbol"]) > 20) or (r["name"] is not None and len(r["name"]) > 100):
            out[(r["landing_id"], "too_long")] += 1
        if r["symbol"] is not None and keys[k] > 1:
            out[(r["landing_id"], "duplicate_key")] += 1
        if r["symbol"] is not None and k in stored_keys:
            out[(r["landing_id"], "existing_key")] += 1
    return dict(out)

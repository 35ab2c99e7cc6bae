"""Reference SQL of the queries, for checking them with DuckDB.

Each ``.sql`` file beside the operators states one query's result over the
base tables registered as views under their names (``price_ticks``,
``pipeline_runs``, ``run_events``, ``market_snapshots``, ``assets``), with
timestamps read as UTC and evaluation instant ``DEFAULT_AS_OF``. Queries that
build on the results in ``SHARED`` name them as tables.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).resolve().parent.parent / "operators"

#: Results that other queries build on, each after those it needs itself.
SHARED = ("conform_prices", "market_index")


def oracle_queries() -> dict[str, str]:
    """Query name to SQL text, one per ``.sql`` file."""
    texts = {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
    for shared in SHARED:
        for name, text in texts.items():
            if name != shared and f" {shared} " in text:
                texts[name] = f"WITH {shared} AS MATERIALIZED ({texts[shared]})\nSELECT * FROM ({text})"
    return texts

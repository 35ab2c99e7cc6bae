"""DataFrame transformations.

``prices`` (staging, hourly and daily marts, latest prices, dedup, rank
changes), ``sequence`` (skew-safe previous-row lookups), ``runs`` (run-log
staging, monitoring, overview, degradation), ``runlog`` (folding run-log
writes), ``health``, ``alerts``, ``reports`` (dashboard windows and
summaries), ``quality`` (declared data tests), ``constraints`` (price table
constraints on a batch), ``market`` (market-wide metrics) and ``audit``
(ingest audits). The ``.sql`` files beside them state the same results in
DuckDB SQL, for checking.
"""

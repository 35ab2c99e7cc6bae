"""Structured Streaming forms: ``common`` (exactly-once batch output,
versions, compaction), ``prices`` (dedup, hourly, daily, latest prices, tick
change), ``pipelines`` (run log, ingest, alerts) and ``jobs`` (runnable
jobs over a folder of base tables)."""

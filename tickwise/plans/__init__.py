"""Jobs and storage: ``jobs`` (one function per query over a folder of base
tables), ``marts`` (the transform run), ``ingest`` (the audited ingest),
``warehouse`` (versioned tables published by markers) and ``oracle`` (the
reference SQL of the queries)."""

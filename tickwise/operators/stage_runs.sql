WITH runs AS (
    SELECT * REPLACE (timezone('UTC', started_at) AS started_at, timezone('UTC', completed_at) AS completed_at),
        (epoch_us(timezone('UTC', completed_at)) - epoch_us(timezone('UTC', started_at))) / 1000000.0 AS duration_seconds
    FROM pipeline_runs
)
SELECT id AS run_id, run_id AS run_identifier, stage, status, records_processed, error_message, started_at,
    completed_at, duration_seconds
FROM runs

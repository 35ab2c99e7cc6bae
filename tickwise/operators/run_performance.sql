WITH runs AS (
    SELECT * REPLACE (timezone('UTC', started_at) AS started_at, timezone('UTC', completed_at) AS completed_at),
        (epoch_us(timezone('UTC', completed_at)) - epoch_us(timezone('UTC', started_at))) / 1000000.0 AS duration_seconds
    FROM pipeline_runs
)
SELECT id, run_id, stage, status, duration_seconds,
    CASE WHEN status = 'success' THEN 1 ELSE 0 END AS is_success,
    CASE WHEN completed_at IS NULL THEN 'Running'
         WHEN duration_seconds < 30 THEN 'Fast'
         WHEN duration_seconds < 120 THEN 'Normal'
         ELSE 'Slow' END AS performance_category
FROM runs

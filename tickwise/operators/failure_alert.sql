WITH runs AS (
    SELECT * REPLACE (timezone('UTC', started_at) AS started_at, timezone('UTC', completed_at) AS completed_at),
        (epoch_us(timezone('UTC', completed_at)) - epoch_us(timezone('UTC', started_at))) / 1000000.0 AS duration_seconds
    FROM pipeline_runs
),
fail AS (
    SELECT 'Pipeline Failure' AS type, 'High' AS severity, n || ' pipeline run(s) failed in the last hour' AS message,
        TIMESTAMP '2026-03-31 23:59:59' AS timestamp
    FROM (SELECT count(*) FILTER (WHERE status = 'failed') AS n FROM runs WHERE started_at >= TIMESTAMP '2026-03-31 23:59:59' - INTERVAL 1 HOUR)
    WHERE n > 0
)
SELECT * FROM fail

WITH runs AS (
    SELECT * REPLACE (timezone('UTC', started_at) AS started_at, timezone('UTC', completed_at) AS completed_at),
        (epoch_us(timezone('UTC', completed_at)) - epoch_us(timezone('UTC', started_at))) / 1000000.0 AS duration_seconds
    FROM pipeline_runs
)
SELECT
    CASE WHEN count(*) = 0 THEN NULL
         WHEN max(CASE WHEN rn = 1 THEN status END) = 'running' THEN 'running'
         ELSE 'stopped' END AS state,
    count(*) FILTER (WHERE status = 'success') * 100.0 / nullif(count(*), 0) AS success_rate_pct,
    avg(duration_seconds) AS avg_duration_seconds,
    sum(records_processed)::BIGINT AS total_records
FROM (SELECT *, row_number() OVER (ORDER BY started_at DESC, id DESC) AS rn FROM runs)

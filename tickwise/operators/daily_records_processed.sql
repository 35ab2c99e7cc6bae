WITH runs AS (
    SELECT * REPLACE (timezone('UTC', started_at) AS started_at, timezone('UTC', completed_at) AS completed_at),
        (epoch_us(timezone('UTC', completed_at)) - epoch_us(timezone('UTC', started_at))) / 1000000.0 AS duration_seconds
    FROM pipeline_runs
),
mon AS (
    SELECT stage, run_date,
        count(*) AS total_runs,
        count(*) FILTER (WHERE status = 'success') AS successful_runs,
        sum(records_processed)::BIGINT AS total_records_processed,
        avg(duration_seconds) AS avg_duration_seconds,
        max(duration_seconds) AS max_duration_seconds,
        ((count(*) FILTER (WHERE status = 'success') * 20000 + count(*)) // (2 * count(*))) / 100.0 AS success_rate_pct,
        max(CASE WHEN rn = 1 THEN status END) AS latest_run_status
    FROM (
        SELECT *, CAST(started_at AS DATE) AS run_date,
            row_number() OVER (PARTITION BY stage, CAST(started_at AS DATE) ORDER BY started_at DESC, id DESC) AS rn
        FROM runs
        WHERE started_at >= CAST(CAST(TIMESTAMP '2026-03-31 23:59:59' AS DATE) AS TIMESTAMP) - INTERVAL 30 DAY
    )
    GROUP BY stage, run_date
),
recent_mon AS (
    SELECT stage, run_date, total_runs, successful_runs, total_records_processed, avg_duration_seconds,
        success_rate_pct, latest_run_status
    FROM mon
    WHERE run_date >= CAST(TIMESTAMP '2026-03-31 23:59:59' AS DATE) - INTERVAL 7 DAY
)
SELECT run_date, sum(total_records_processed)::BIGINT AS records FROM recent_mon GROUP BY run_date

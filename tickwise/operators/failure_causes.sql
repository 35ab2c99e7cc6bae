WITH runs AS (
    SELECT stage, status, timezone('UTC', started_at) AS started_at,
        trim(regexp_replace(regexp_replace(regexp_replace(error_message,
            '\ATraceback \(most recent call last\):\r?(\n[ \t][^\n]*)*(\n|\z)', ''),
            '[0-9]{4,}', '#', 'g'), '[ \t\r\n]+', ' ', 'g'), ' ') AS cause
    FROM pipeline_runs
),
failed AS (SELECT * FROM runs WHERE status = 'failed'),
successes AS (SELECT DISTINCT stage, started_at FROM runs WHERE status = 'success')
SELECT f.stage, f.cause, count(*) AS failures, min(f.started_at) AS first_failed_at, max(f.started_at) AS last_failed_at,
    avg((epoch_us(s.started_at) - epoch_us(f.started_at)) / 1e6) AS avg_recovery_seconds
FROM failed f ASOF LEFT JOIN successes s ON f.stage = s.stage AND f.started_at < s.started_at
GROUP BY f.stage, f.cause

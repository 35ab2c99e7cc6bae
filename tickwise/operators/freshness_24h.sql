WITH raw AS (
    SELECT * REPLACE (timezone('UTC', extracted_at) AS extracted_at, timezone('UTC', created_at) AS created_at)
    FROM price_ticks
)
SELECT max(extracted_at) AS latest_extraction, count(*) AS total_records FROM raw WHERE extracted_at >= TIMESTAMP '2026-03-31 23:59:59' - INTERVAL 24 HOUR

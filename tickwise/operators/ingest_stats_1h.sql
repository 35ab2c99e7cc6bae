WITH raw AS (
    SELECT * REPLACE (timezone('UTC', extracted_at) AS extracted_at, timezone('UTC', created_at) AS created_at)
    FROM price_ticks
)
SELECT count(*) AS total_records, count(DISTINCT symbol) AS unique_symbols, avg(current_price) AS avg_price FROM raw WHERE extracted_at >= TIMESTAMP '2026-03-31 23:59:59' - INTERVAL 1 HOUR

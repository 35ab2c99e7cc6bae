WITH raw AS (
    SELECT * REPLACE (timezone('UTC', extracted_at) AS extracted_at, timezone('UTC', created_at) AS created_at)
    FROM price_ticks
)
SELECT s.total_records, s.unique_symbols, coalesce(s.avg_price, 0.0) AS avg_price, l.latest_extraction,
    coalesce((epoch_us(TIMESTAMP '2026-03-31 23:59:59') - epoch_us(l.latest_extraction)) / 60000000.0, 9999.0) AS minutes_since_last,
    CASE WHEN coalesce((epoch_us(TIMESTAMP '2026-03-31 23:59:59') - epoch_us(l.latest_extraction)) / 60000000.0, 9999.0) <= 120 THEN 'Healthy' ELSE 'Unhealthy' END AS status
FROM (SELECT count(*) AS total_records, count(DISTINCT symbol) AS unique_symbols, avg(current_price) AS avg_price
      FROM raw WHERE extracted_at >= TIMESTAMP '2026-03-31 23:59:59' - INTERVAL 1 HOUR) s,
     (SELECT max(extracted_at) AS latest_extraction FROM raw) l

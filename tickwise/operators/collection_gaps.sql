WITH hours AS (
    SELECT DISTINCT upper(trim(symbol, ' ')) AS symbol, date_trunc('hour', timezone('UTC', extracted_at)) AS extraction_hour
    FROM price_ticks
    WHERE NOT coalesce(current_price <= 0, false) AND NOT coalesce(total_volume < 0, false)
),
stepped AS (
    SELECT symbol, extraction_hour, lag(extraction_hour) OVER (PARTITION BY symbol ORDER BY extraction_hour) AS prev
    FROM hours
)
SELECT symbol, prev + INTERVAL 1 HOUR AS gap_start, extraction_hour - INTERVAL 1 HOUR AS gap_end,
    (epoch(extraction_hour) - epoch(prev))::BIGINT // 3600 - 1 AS missing_hours
FROM stepped
WHERE prev IS NOT NULL AND (epoch(extraction_hour) - epoch(prev))::BIGINT // 3600 - 1 >= 1

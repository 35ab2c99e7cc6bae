WITH raw AS (
    SELECT * REPLACE (timezone('UTC', extracted_at) AS extracted_at, timezone('UTC', created_at) AS created_at)
    FROM price_ticks
),
fresh AS (
    SELECT 'Data Freshness' AS type, 'High' AS severity,
        CASE WHEN latest IS NULL THEN 'No data extracted yet'
             ELSE 'No data extracted in the last ' || printf('%.1f', (epoch_us(TIMESTAMP '2026-03-31 23:59:59') - epoch_us(latest)) / 1000000.0 / 3600.0) || ' hours' END AS message,
        TIMESTAMP '2026-03-31 23:59:59' AS timestamp
    FROM (SELECT max(extracted_at) AS latest FROM raw)
    WHERE latest IS NULL OR (epoch_us(TIMESTAMP '2026-03-31 23:59:59') - epoch_us(latest)) / 1000000.0 / 3600.0 > 2
)
SELECT * FROM fresh

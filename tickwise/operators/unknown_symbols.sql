WITH kept AS (
    SELECT upper(trim(symbol, ' ')) AS symbol, timezone('UTC', extracted_at) AS extracted_at
    FROM price_ticks
    WHERE NOT coalesce(current_price <= 0, false) AND NOT coalesce(total_volume < 0, false)
)
SELECT symbol, count(*) AS rows, min(extracted_at) AS first_seen, max(extracted_at) AS last_seen
FROM kept
WHERE symbol NOT IN (SELECT symbol FROM assets WHERE symbol IS NOT NULL)
GROUP BY symbol

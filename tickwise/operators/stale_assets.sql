WITH kept AS (
    SELECT upper(trim(symbol, ' ')) AS symbol, timezone('UTC', extracted_at) AS extracted_at
    FROM price_ticks
    WHERE NOT coalesce(current_price <= 0, false) AND NOT coalesce(total_volume < 0, false)
),
newest AS (SELECT symbol, max(extracted_at) AS last_tick FROM kept GROUP BY symbol)
SELECT a.symbol, a.name, n.last_tick,
    (epoch_us(TIMESTAMP '2026-03-31 23:59:59') - epoch_us(n.last_tick)) / 3600000000.0 AS hours_since
FROM assets a LEFT JOIN newest n ON n.symbol = a.symbol
WHERE a.tracked
  AND (n.last_tick IS NULL OR (epoch_us(TIMESTAMP '2026-03-31 23:59:59') - epoch_us(n.last_tick)) / 3600000000.0 > 2)

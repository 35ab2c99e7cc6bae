WITH spelled AS (
    SELECT *, upper(translate(regexp_replace(symbol, '^[\s\x0b\x{85}\p{Z}]+|[\s\x0b\x{85}\p{Z}]+$', '', 'g'), wide, plain)) AS symbol_key
    FROM price_ticks, (SELECT string_agg(chr(i::int + 65248), '' ORDER BY i) AS wide, string_agg(chr(i::int), '' ORDER BY i) AS plain FROM range(33, 127) r(i))
),
known AS (
    SELECT *, upper(trim(symbol)) AS symbol_key FROM assets
    QUALIFY row_number() OVER (PARTITION BY upper(trim(symbol)) ORDER BY asset_id) = 1
),
valid AS (
    SELECT a.asset_id, a.symbol, a.name, a.category, timezone('UTC', t.extracted_at) AS extracted_at, t.id AS price_id,
        t.current_price, t.market_cap, t.total_volume, t.market_cap_rank, timezone('UTC', t.created_at) AS created_at
    FROM spelled t JOIN known a USING (symbol_key)
    WHERE symbol_key <> '' AND t.current_price > 0 AND NOT isnan(t.current_price) AND NOT coalesce(t.total_volume < 0, false)
      AND timezone('UTC', t.extracted_at) <= TIMESTAMP '2026-03-31 23:59:59'
    QUALIFY row_number() OVER (PARTITION BY a.asset_id, t.extracted_at ORDER BY t.created_at, t.id) = 1
),
compared AS (
    SELECT *, median(current_price) OVER near AS m, count(*) OVER near AS n
    FROM valid
    WINDOW near AS (PARTITION BY asset_id ORDER BY epoch(extracted_at)::bigint // 86400 RANGE BETWEEN 3 PRECEDING AND 3 FOLLOWING)
)
SELECT * EXCLUDE (m, n) FROM compared WHERE n < 3 OR (current_price <= 100 * m AND current_price >= m / 100)

WITH norm AS (
    WITH arrays AS (
        SELECT landing_id, timezone('UTC', extracted_at) AS extracted_at, payload::JSON AS body
        FROM market_snapshots
        WHERE http_status = 200 AND coalesce(json_valid(payload), false) AND json_type(payload::JSON) = 'ARRAY'
    ),
    coins AS (
        SELECT landing_id, extracted_at, unnest(json_extract(body, '$[*]')) AS c FROM arrays
    )
    SELECT
        landing_id,
        CASE WHEN json_exists(c, '$.symbol') THEN upper(json_extract_string(c, '$.symbol')) ELSE '' END AS symbol,
        CASE WHEN json_exists(c, '$.name') THEN json_extract_string(c, '$.name') ELSE '' END AS name,
        CASE WHEN json_exists(c, '$.current_price') THEN json_extract_string(c, '$.current_price')::DOUBLE ELSE 0.0 END AS current_price,
        json_extract_string(c, '$.market_cap')::DOUBLE AS market_cap,
        json_extract_string(c, '$.total_volume')::DOUBLE AS total_volume,
        json_extract_string(c, '$.price_change_24h')::DOUBLE AS price_change_24h,
        json_extract_string(c, '$.price_change_percentage_24h')::DOUBLE AS price_change_percentage_24h,
        json_extract_string(c, '$.price_change_percentage_1h_in_currency')::DOUBLE AS price_change_percentage_1h,
        json_extract_string(c, '$.price_change_percentage_7d_in_currency')::DOUBLE AS price_change_percentage_7d,
        TRY_CAST(json_extract_string(c, '$.market_cap_rank') AS INTEGER) AS market_cap_rank,
        json_extract_string(c, '$.circulating_supply')::DOUBLE AS circulating_supply,
        json_extract_string(c, '$.total_supply')::DOUBLE AS total_supply,
        json_extract_string(c, '$.max_supply')::DOUBLE AS max_supply,
        json_extract_string(c, '$.ath')::DOUBLE AS ath,
        json_extract_string(c, '$.atl')::DOUBLE AS atl,
        json_extract_string(c, '$.last_updated') AS last_updated,
        extracted_at
    FROM coins
),
stored AS (
    SELECT DISTINCT symbol, timezone('UTC', extracted_at) AS extracted_at FROM price_ticks
),
keyed AS (
    SELECT n.*,
        count(*) FILTER (WHERE n.symbol IS NOT NULL) OVER (PARTITION BY n.symbol, n.extracted_at) AS key_rows,
        s.symbol IS NOT NULL AS stored_key
    FROM norm n LEFT JOIN stored s ON s.symbol = n.symbol AND s.extracted_at = n.extracted_at
),
flags AS (
    SELECT landing_id, 'not_null' AS violation FROM keyed WHERE symbol IS NULL OR name IS NULL OR current_price IS NULL
    UNION ALL
    SELECT landing_id, 'too_long' FROM keyed WHERE coalesce(length(symbol) > 20, false) OR coalesce(length(name) > 100, false)
    UNION ALL
    SELECT landing_id, 'duplicate_key' FROM keyed WHERE symbol IS NOT NULL AND key_rows > 1
    UNION ALL
    SELECT landing_id, 'existing_key' FROM keyed WHERE stored_key
)
SELECT landing_id, violation, count(*) AS violating_rows FROM flags GROUP BY landing_id, violation

WITH raw AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT * REPLACE (timezone('UTC', extracted_at) AS extracted_at, timezone('UTC', created_at) AS created_at),
            row_number() OVER (PARTITION BY symbol, extracted_at ORDER BY created_at, id) AS rn
        FROM price_ticks
    ) WHERE rn = 1
),
std AS (
    SELECT
        id AS price_id,
        current_price AS price_usd,
        market_cap,
        total_volume AS volume_24h,
        price_change_24h,
        price_change_percentage_24h AS price_change_pct_24h,
        market_cap_rank,
        extracted_at,
        created_at,
        upper(trim(symbol, ' ')) AS symbol,
        trim(name, ' ') AS crypto_name,
        coalesce(current_price <= 0, false) AS is_invalid_price,
        coalesce(market_cap <= 0, false) AS is_invalid_market_cap,
        coalesce(total_volume < 0, false) AS is_invalid_volume,
        CAST(extracted_at AS DATE) AS extraction_date,
        date_trunc('hour', extracted_at) AS extraction_hour
    FROM raw
),
kept AS (
    SELECT * FROM std WHERE NOT is_invalid_price AND NOT is_invalid_volume
),
hourly AS (
    SELECT symbol, crypto_name, extraction_hour,
        count(*) AS total_records,
        count(*) FILTER (WHERE price_usd <= 0) AS invalid_price_records,
        avg(price_usd) AS avg_price_usd,
        min(price_usd) AS min_price_usd,
        max(price_usd) AS max_price_usd,
        stddev_samp(price_usd) AS price_volatility,
        avg(volume_24h) AS avg_volume_24h,
        avg(market_cap) AS avg_market_cap
    FROM kept
    GROUP BY symbol, crypto_name, extraction_hour
)
SELECT * FROM hourly

WITH raw AS (
    SELECT * REPLACE (timezone('UTC', extracted_at) AS extracted_at, timezone('UTC', created_at) AS created_at)
    FROM price_ticks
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
)
SELECT symbol, crypto_name, extraction_date,
    arg_min_null(price_usd, row(extracted_at, price_id)) AS open_price,
    max(price_usd) AS high_price,
    min(price_usd) AS low_price,
    arg_max_null(price_usd, row(extracted_at, price_id)) AS close_price,
    avg(volume_24h) AS avg_volume_24h,
    avg(market_cap) AS avg_market_cap,
    avg(market_cap_rank) AS avg_market_cap_rank,
    stddev_samp(price_usd) AS daily_volatility,
    (max(price_usd) - min(price_usd)) / avg(price_usd) * 100 AS daily_range_pct,
    count(*) AS total_records,
    min(extracted_at) AS first_extraction,
    max(extracted_at) AS last_extraction
FROM kept
GROUP BY symbol, crypto_name, extraction_date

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
),
perf AS (
    SELECT symbol, crypto_name, extraction_hour, avg_price_usd, min_price_usd, max_price_usd,
        price_volatility, avg_volume_24h, avg_market_cap, total_records,
        prev AS previous_hour_price,
        (1 - invalid_price_records::DOUBLE / greatest(total_records, 1)) * 100 AS data_quality_score,
        CASE WHEN prev > 0 THEN (avg_price_usd - prev) / prev * 100 END AS hourly_change_pct,
        CASE WHEN price_volatility IS NULL THEN 'Unknown'
             WHEN price_volatility < avg_price_usd * 0.01 THEN 'Low Volatility'
             WHEN price_volatility < avg_price_usd * 0.05 THEN 'Medium Volatility'
             ELSE 'High Volatility' END AS volatility_category
    FROM (
        SELECT *, lag(avg_price_usd) OVER (PARTITION BY symbol ORDER BY extraction_hour, crypto_name NULLS FIRST) AS prev
        FROM hourly
    )
),
recent_hourly AS (
    SELECT symbol, crypto_name, extraction_hour, avg_price_usd, hourly_change_pct, price_volatility,
        volatility_category, data_quality_score
    FROM perf
    WHERE extraction_hour >= TIMESTAMP '2026-03-31 23:59:59' - INTERVAL 48 HOUR
),
watched AS (
    SELECT * FROM recent_hourly
    WHERE symbol IN (SELECT symbol FROM assets WHERE tracked)
       OR NOT EXISTS (SELECT 1 FROM assets WHERE tracked)
)
SELECT symbol, avg(price_volatility) AS avg_volatility FROM watched GROUP BY symbol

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
)
SELECT symbol, crypto_name, extraction_hour, total_records, invalid_price_records,
    (1 - invalid_price_records::DOUBLE / greatest(total_records, 1)) * 100 AS data_quality_score,
    CASE WHEN (1 - invalid_price_records::DOUBLE / greatest(total_records, 1)) * 100 >= 95 THEN 'Excellent'
         WHEN (1 - invalid_price_records::DOUBLE / greatest(total_records, 1)) * 100 >= 80 THEN 'Good'
         WHEN (1 - invalid_price_records::DOUBLE / greatest(total_records, 1)) * 100 >= 60 THEN 'Fair'
         ELSE 'Poor' END AS quality_category
FROM (
    SELECT symbol, crypto_name, extraction_hour, count(*) AS total_records,
        count(*) FILTER (WHERE price_usd <= 0) AS invalid_price_records
    FROM std GROUP BY symbol, crypto_name, extraction_hour
)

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
latest AS (
    SELECT symbol, crypto_name, price_usd AS current_price, market_cap, volume_24h, price_change_24h,
        price_change_pct_24h, market_cap_rank, extracted_at AS last_updated,
        CASE WHEN price_change_pct_24h > 10 THEN 'Strong Gain'
             WHEN price_change_pct_24h > 5 THEN 'Moderate Gain'
             WHEN price_change_pct_24h > 0 THEN 'Slight Gain'
             WHEN price_change_pct_24h > -5 THEN 'Slight Loss'
             WHEN price_change_pct_24h > -10 THEN 'Moderate Loss'
             ELSE 'Strong Loss' END AS price_trend_category,
        CASE WHEN market_cap_rank <= 10 THEN 'Large Cap'
             WHEN market_cap_rank <= 50 THEN 'Mid Cap'
             WHEN market_cap_rank <= 100 THEN 'Small Cap'
             ELSE 'Micro Cap' END AS market_cap_category
    FROM (
        SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY extracted_at DESC, price_id DESC) AS rn
        FROM kept WHERE extraction_date = CAST(TIMESTAMP '2026-03-31 23:59:59' AS DATE)
    )
    WHERE rn = 1
),
runs AS (
    SELECT * REPLACE (timezone('UTC', started_at) AS started_at, timezone('UTC', completed_at) AS completed_at),
        (epoch_us(timezone('UTC', completed_at)) - epoch_us(timezone('UTC', started_at))) / 1000000.0 AS duration_seconds
    FROM pipeline_runs
),
fresh AS (
    SELECT 'Data Freshness' AS type, 'High' AS severity,
        CASE WHEN latest IS NULL THEN 'No data extracted yet'
             ELSE 'No data extracted in the last ' || printf('%.1f', (epoch_us(TIMESTAMP '2026-03-31 23:59:59') - epoch_us(latest)) / 1000000.0 / 3600.0) || ' hours' END AS message,
        TIMESTAMP '2026-03-31 23:59:59' AS timestamp
    FROM (SELECT max(extracted_at) AS latest FROM raw)
    WHERE latest IS NULL OR (epoch_us(TIMESTAMP '2026-03-31 23:59:59') - epoch_us(latest)) / 1000000.0 / 3600.0 > 2
),
fail AS (
    SELECT 'Pipeline Failure' AS type, 'High' AS severity, n || ' pipeline run(s) failed in the last hour' AS message,
        TIMESTAMP '2026-03-31 23:59:59' AS timestamp
    FROM (SELECT count(*) FILTER (WHERE status = 'failed') AS n FROM runs WHERE started_at >= TIMESTAMP '2026-03-31 23:59:59' - INTERVAL 1 HOUR)
    WHERE n > 0
),
anom AS (
    SELECT 'Price Anomaly' AS type, 'Medium' AS severity,
        symbol || ' changed ' || printf('%.1f', price_change_pct_24h) || '% in 24h' AS message, TIMESTAMP '2026-03-31 23:59:59' AS timestamp
    FROM latest WHERE abs(price_change_pct_24h) > 20
)
SELECT * FROM fresh UNION ALL SELECT * FROM fail UNION ALL SELECT * FROM anom

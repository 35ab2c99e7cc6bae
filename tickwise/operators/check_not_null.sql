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
runs AS (
    SELECT * REPLACE (timezone('UTC', started_at) AS started_at, timezone('UTC', completed_at) AS completed_at),
        (epoch_us(timezone('UTC', completed_at)) - epoch_us(timezone('UTC', started_at))) / 1000000.0 AS duration_seconds
    FROM pipeline_runs
),
price_fail AS (
    SELECT 'staged_prices' AS model, c.check_name, c.column_name, k.price_id AS record_id
    FROM kept k, (VALUES
        ('not_null_price_id', 'price_id'), ('not_null_symbol', 'symbol'), ('not_null_price_usd', 'price_usd'),
        ('not_null_market_cap', 'market_cap'), ('not_null_volume_24h', 'volume_24h'),
        ('not_null_extracted_at', 'extracted_at'), ('accepted_range_price_usd', 'price_usd'),
        ('accepted_range_market_cap', 'market_cap'), ('accepted_range_volume_24h', 'volume_24h'),
        ('expression_extracted_at', 'extracted_at')) c(check_name, column_name)
    WHERE CASE c.check_name
        WHEN 'not_null_price_id' THEN k.price_id IS NULL
        WHEN 'not_null_symbol' THEN k.symbol IS NULL
        WHEN 'not_null_price_usd' THEN k.price_usd IS NULL
        WHEN 'not_null_market_cap' THEN k.market_cap IS NULL
        WHEN 'not_null_volume_24h' THEN k.volume_24h IS NULL
        WHEN 'not_null_extracted_at' THEN k.extracted_at IS NULL
        WHEN 'accepted_range_price_usd' THEN coalesce(k.price_usd < 0, false)
        WHEN 'accepted_range_market_cap' THEN coalesce(k.market_cap < 0, false)
        WHEN 'accepted_range_volume_24h' THEN coalesce(k.volume_24h < 0, false)
        WHEN 'expression_extracted_at' THEN coalesce(k.extracted_at > TIMESTAMP '2026-03-31 23:59:59', false)
    END
),
run_fail AS (
    SELECT 'staged_runs' AS model, 'not_null_' || c.column_name AS check_name, c.column_name, r.id AS record_id
    FROM runs r, (VALUES ('run_id'), ('stage'), ('status')) c(column_name)
    WHERE CASE c.column_name WHEN 'run_id' THEN r.id IS NULL WHEN 'stage' THEN r.stage IS NULL ELSE r.status IS NULL END
),
dups AS (
    SELECT price_id, count(*) AS occurrences FROM kept WHERE price_id IS NOT NULL GROUP BY price_id HAVING count(*) > 1
)
SELECT model, column_name, record_id FROM price_fail WHERE check_name LIKE 'not_null_%'
UNION ALL SELECT model, column_name, record_id FROM run_fail

WITH days AS (
    SELECT asset_id, symbol, extracted_at::date AS price_date, arg_max(current_price, extracted_at) AS price
    FROM conform_prices GROUP BY ALL
),
returns AS (
    SELECT d.asset_id, d.symbol, d.price_date, (d.price / b.price - 1) * 100 AS change
    FROM days d JOIN days b ON b.asset_id = d.asset_id AND b.price_date = d.price_date - 1
),
market AS (
    SELECT d.index_date, d.change_pct FROM market_index d
    JOIN market_index b ON b.category IS NULL AND b.index_date = d.index_date - 1
    WHERE d.category IS NULL AND d.change_pct IS NOT NULL
),
betas AS (
    SELECT asset_id, symbol, count(*) AS days,
        CASE WHEN min(change_pct) < max(change_pct) THEN regr_slope(change, change_pct) END AS beta
    FROM returns JOIN market ON index_date = price_date GROUP BY ALL HAVING count(*) >= 3
)
SELECT asset_id, symbol, shock_pct, days, beta, CASE WHEN beta IS NOT NULL THEN greatest(beta * shock_pct, -100) END AS expected_change_pct
FROM betas, (SELECT unnest([-10.0, -20.0, -40.0])::double AS shock_pct)

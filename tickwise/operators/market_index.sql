WITH RECURSIVE caps AS (
    SELECT asset_id, category, extracted_at::date AS index_date, arg_max(market_cap, extracted_at) AS cap
    FROM conform_prices WHERE market_cap > 0 GROUP BY ALL
),
scoped AS (SELECT false AS whole, * FROM caps UNION ALL SELECT true, asset_id, NULL, index_date, cap FROM caps),
dates AS (
    SELECT whole, category, index_date, count(*) AS assets, sum(cap) AS total_market_cap,
        lag(index_date) OVER scope AS comparison_date, row_number() OVER scope AS k
    FROM scoped GROUP BY whole, category, index_date
    WINDOW scope AS (PARTITION BY whole, category ORDER BY index_date)
),
changes AS (
    SELECT d.whole, d.category, d.index_date, d.k, any_value(d.assets) AS assets, any_value(d.total_market_cap) AS total_market_cap,
        count(b.cap) AS shared_assets, (sum(a.cap) FILTER (b.cap IS NOT NULL) / sum(b.cap) - 1) * 100 AS change_pct
    FROM dates d
    JOIN scoped a ON a.whole = d.whole AND a.category IS NOT DISTINCT FROM d.category AND a.index_date = d.index_date
    LEFT JOIN scoped b ON b.whole = d.whole AND b.category IS NOT DISTINCT FROM d.category AND b.index_date = d.comparison_date AND b.asset_id = a.asset_id
    GROUP BY d.whole, d.category, d.index_date, d.k
),
chained AS (
    SELECT *, 100.0::double AS index_value FROM changes WHERE k = 1
    UNION ALL
    SELECT c.*, p.index_value * (1 + coalesce(c.change_pct, 0) / 100)
    FROM chained p JOIN changes c ON c.whole = p.whole AND c.category IS NOT DISTINCT FROM p.category AND c.k = p.k + 1
)
SELECT category, index_date, assets, total_market_cap, shared_assets, change_pct, index_value FROM chained

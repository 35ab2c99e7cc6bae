SELECT upper(trim(symbol, ' ')) AS symbol, count(*) AS rows, count(DISTINCT symbol) AS raw_spellings
FROM price_ticks
GROUP BY 1

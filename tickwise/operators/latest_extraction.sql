WITH raw AS (
    SELECT * REPLACE (timezone('UTC', extracted_at) AS extracted_at, timezone('UTC', created_at) AS created_at)
    FROM price_ticks
)
SELECT max(extracted_at) AS latest_extraction FROM raw

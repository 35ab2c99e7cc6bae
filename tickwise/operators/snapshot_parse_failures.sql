SELECT landing_id, http_status, timezone('UTC', extracted_at) AS extracted_at,
    CASE WHEN http_status <> 200 THEN 'http_error' ELSE 'not_array' END AS reason
FROM market_snapshots
WHERE http_status <> 200
   OR NOT coalesce(json_valid(payload), false)
   OR json_type(payload::JSON) <> 'ARRAY'

WITH usable AS (
    SELECT landing_id, timezone('UTC', extracted_at) AS extracted_at, requested_ids, payload::JSON AS body
    FROM market_snapshots
    WHERE http_status = 200 AND coalesce(json_valid(payload), false) AND json_type(payload::JSON) = 'ARRAY'
),
requested AS (
    SELECT landing_id, extracted_at, unnest(string_split(requested_ids, ',')) AS asset_key FROM usable
),
returned AS (
    SELECT landing_id, json_extract_string(c, '$.id') AS asset_key
    FROM (SELECT landing_id, unnest(json_extract(body, '$[*]')) AS c FROM usable)
)
SELECT r.landing_id, r.extracted_at, r.asset_key
FROM requested r
WHERE r.asset_key <> ''
  AND NOT EXISTS (SELECT 1 FROM returned t WHERE t.landing_id = r.landing_id AND t.asset_key = r.asset_key)

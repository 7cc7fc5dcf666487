-- Object points of interest of the counting geocoding responses (JSON
-- object, non-zero status, non-empty regeocode object and pois array), with
-- business area and type as text (strings as is, other values as compact
-- JSON, missing as NULL); written for DuckDB.
WITH parsed AS (
  SELECT lon, lat,
    CASE WHEN json_valid(response) AND json_type(response::JSON) = 'OBJECT' THEN response::JSON END AS j
  FROM geocode_responses
),
counting AS (
  SELECT lon, lat, j FROM parsed
  WHERE j IS NOT NULL
    AND coalesce(TRY_CAST(json_extract_string(j, '$.status') AS INTEGER), 0) <> 0
    AND json_type(j, '$.regeocode') = 'OBJECT' AND len(json_keys(j, '$.regeocode')) > 0
    AND json_type(j, '$.regeocode.pois') = 'ARRAY' AND json_array_length(j, '$.regeocode.pois') > 0
),
elements AS (
  SELECT lon, lat, unnest(json_extract(j, '$.regeocode.pois[*]')) AS e FROM counting
)
SELECT lon, lat,
  CASE WHEN json_type(e, '$.businessarea') = 'VARCHAR' THEN json_extract_string(e, '$.businessarea')
       WHEN json_type(e, '$.businessarea') IS NULL THEN NULL
       ELSE json_extract(e, '$.businessarea')::VARCHAR END AS businessarea,
  CASE WHEN json_type(e, '$.type') = 'VARCHAR' THEN json_extract_string(e, '$.type')
       WHEN json_type(e, '$.type') IS NULL THEN NULL
       ELSE json_extract(e, '$.type')::VARCHAR END AS poi_type
FROM elements
WHERE json_type(e) = 'OBJECT'

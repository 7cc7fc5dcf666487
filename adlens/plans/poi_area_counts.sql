-- Object points of interest per business-area text ('[]' excluded, empty
-- and NULL kept as groups) over the counting responses; written for DuckDB.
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
),
pois AS (
  SELECT
    CASE WHEN json_type(e, '$.businessarea') = 'VARCHAR' THEN json_extract_string(e, '$.businessarea')
         WHEN json_type(e, '$.businessarea') IS NULL THEN NULL
         ELSE json_extract(e, '$.businessarea')::VARCHAR END AS businessarea,
    json_type(e, '$.type') = 'VARCHAR' AS type_is_string,
    CASE WHEN json_type(e, '$.type') = 'VARCHAR' THEN json_extract_string(e, '$.type')
         WHEN json_type(e, '$.type') IS NULL THEN NULL
         ELSE json_extract(e, '$.type')::VARCHAR END AS poi_type
  FROM elements
  WHERE json_type(e) = 'OBJECT'
),
tokens AS (
  SELECT businessarea, token FROM (
    SELECT businessarea, unnest(CASE WHEN type_is_string THEN string_split(poi_type, ';')
                                     WHEN poi_type IS NOT NULL THEN [poi_type] ELSE [] END) AS token
    FROM pois
  ) WHERE token <> ''
)
SELECT businessarea, count(*)::BIGINT AS poi_count
FROM pois
WHERE businessarea IS DISTINCT FROM '[]'
GROUP BY businessarea

-- Per stored geocoding response: whether it is one JSON object, its status
-- as an integer (number or numeric text, 0 when missing), its object POIs and
-- its business areas with a non-blank name; written for DuckDB.
WITH parsed AS (
  SELECT lon, lat, response,
    CASE WHEN json_valid(response) AND json_type(response::JSON) = 'OBJECT' THEN response::JSON END AS j
  FROM geocode_responses
)
SELECT lon, lat, j IS NOT NULL AS parsed,
  CASE WHEN j IS NOT NULL THEN coalesce(TRY_CAST(json_extract_string(j, '$.status') AS INTEGER), 0) END AS status,
  CASE WHEN j IS NULL THEN 0 ELSE coalesce((SELECT count(*) FROM unnest(json_extract(j, '$.regeocode.pois[*]')) t(e) WHERE json_type(e) = 'OBJECT'), 0) END::INTEGER AS poi_objects,
  CASE WHEN j IS NULL THEN 0 ELSE coalesce((SELECT count(*) FROM unnest(json_extract(j, '$.regeocode.addressComponent.businessAreas[*]')) t(e)
     WHERE json_type(e) = 'OBJECT' AND json_type(e, '$.name') = 'VARCHAR'
       AND coalesce(regexp_matches(json_extract_string(e, '$.name'), '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{205F}\x{3000}]'), false)), 0) END::INTEGER AS area_names
FROM parsed

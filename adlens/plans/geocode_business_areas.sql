-- Business-area names (object elements with a non-blank string name, in
-- array order) of each stored geocoding response that is a JSON object with a
-- non-zero status and at least one such name; written for DuckDB.
WITH parsed AS (
  SELECT lon, lat,
    CASE WHEN json_valid(response) AND json_type(response::JSON) = 'OBJECT' THEN response::JSON END AS j
  FROM geocode_responses
),
usable AS (
  SELECT lon, lat, j FROM parsed
  WHERE j IS NOT NULL AND coalesce(TRY_CAST(json_extract_string(j, '$.status') AS INTEGER), 0) <> 0
),
named AS (
  SELECT lon, lat,
    [json_extract_string(e, '$.name')
     FOR e IN coalesce(json_extract(j, '$.regeocode.addressComponent.businessAreas[*]'), [])
     IF json_type(e) = 'OBJECT' AND json_type(e, '$.name') = 'VARCHAR'
        AND coalesce(regexp_matches(json_extract_string(e, '$.name'), '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{205F}\x{3000}]'), false)] AS areas
  FROM usable
)
SELECT lon, lat, areas FROM named WHERE len(areas) > 0

-- Events with usable coordinates inside the covered box and their 6-character
-- geohash, found by plain bisection (15 halvings per axis, a value on a
-- midpoint goes to the upper half); written for DuckDB.
WITH RECURSIVE
parsed AS (
  SELECT sessionid,
    TRY_CAST(regexp_extract(long, '^[\x00-\x20]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[\x00-\x20]*$', 1) AS DOUBLE) AS lon,
    TRY_CAST(regexp_extract(lat, '^[\x00-\x20]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[\x00-\x20]*$', 1) AS DOUBLE) AS lat
  FROM ad_events
),
located AS (
  SELECT * FROM parsed WHERE lon BETWEEN 73 AND 136 AND lat BETWEEN 3 AND 53
),
points AS (
  SELECT DISTINCT lon, lat FROM located
),
halvings(lon, lat, lo_x, hi_x, lo_y, hi_y, i, x, y) AS (
  SELECT lon, lat, -180.0::DOUBLE, 180.0::DOUBLE, -90.0::DOUBLE, 90.0::DOUBLE, 0, 0::BIGINT, 0::BIGINT
  FROM points
  UNION ALL
  SELECT lon, lat,
    CASE WHEN lon >= (lo_x + hi_x) / 2 THEN (lo_x + hi_x) / 2 ELSE lo_x END,
    CASE WHEN lon >= (lo_x + hi_x) / 2 THEN hi_x ELSE (lo_x + hi_x) / 2 END,
    CASE WHEN lat >= (lo_y + hi_y) / 2 THEN (lo_y + hi_y) / 2 ELSE lo_y END,
    CASE WHEN lat >= (lo_y + hi_y) / 2 THEN hi_y ELSE (lo_y + hi_y) / 2 END,
    i + 1,
    x * 2 + CASE WHEN lon >= (lo_x + hi_x) / 2 THEN 1 ELSE 0 END,
    y * 2 + CASE WHEN lat >= (lo_y + hi_y) / 2 THEN 1 ELSE 0 END
  FROM halvings
  WHERE i < 15
),
codes AS (
  SELECT lon, lat,
    list_sum([(((x >> k) & 1) << (2 * k + 1)) | (((y >> k) & 1) << (2 * k)) FOR k IN range(15)]) AS code
  FROM halvings
  WHERE i = 15
),
cells AS (
  SELECT lon, lat,
    array_to_string([substr('0123456789bcdefghjkmnpqrstuvwxyz', (((code >> (25 - 5 * j)) & 31) + 1)::INTEGER, 1)
                      FOR j IN range(6)], '') AS geohash
  FROM codes
)
SELECT l.sessionid, l.lon, l.lat, c.geohash
FROM located l JOIN cells c ON l.lon = c.lon AND l.lat = c.lat

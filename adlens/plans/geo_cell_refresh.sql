-- The geo-cell cache after resolving cells that located events need and the
-- cache lacks or holds blank: a response with business-area names resolves
-- the cell of its own point (cells by plain bisection), the smallest (lon,
-- lat) winning; names joined by ','; other cache rows unchanged; written for
-- DuckDB.
WITH RECURSIVE
parsed AS (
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
),
area_answers AS (
  SELECT lon, lat, areas FROM named WHERE len(areas) > 0
),
users AS (
  SELECT e.*, coalesce(list_filter([
      CASE WHEN coalesce(regexp_matches(imei, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{205F}\x{3000}]'), false) THEN 'IM' || imei END,
      CASE WHEN coalesce(regexp_matches(mac, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{205F}\x{3000}]'), false) THEN 'MC' || mac END,
      CASE WHEN coalesce(regexp_matches(idfa, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{205F}\x{3000}]'), false) THEN 'ID' || idfa END,
      CASE WHEN coalesce(regexp_matches(openudid, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{205F}\x{3000}]'), false) THEN 'OD' || openudid END,
      CASE WHEN coalesce(regexp_matches(androidid, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{205F}\x{3000}]'), false) THEN 'AD' || androidid END,
      CASE WHEN coalesce(regexp_matches(imeimd5, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{205F}\x{3000}]'), false) THEN 'IM' || imeimd5 END,
      CASE WHEN coalesce(regexp_matches(macmd5, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{205F}\x{3000}]'), false) THEN 'MC' || macmd5 END,
      CASE WHEN coalesce(regexp_matches(idfamd5, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{205F}\x{3000}]'), false) THEN 'ID' || idfamd5 END,
      CASE WHEN coalesce(regexp_matches(openudidmd5, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{205F}\x{3000}]'), false) THEN 'OD' || openudidmd5 END,
      CASE WHEN coalesce(regexp_matches(androididmd5, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{205F}\x{3000}]'), false) THEN 'AD' || androididmd5 END,
      CASE WHEN coalesce(regexp_matches(imeisha1, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{205F}\x{3000}]'), false) THEN 'IM' || imeisha1 END,
      CASE WHEN coalesce(regexp_matches(macsha1, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{205F}\x{3000}]'), false) THEN 'MC' || macsha1 END,
      CASE WHEN coalesce(regexp_matches(idfasha1, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{205F}\x{3000}]'), false) THEN 'ID' || idfasha1 END,
      CASE WHEN coalesce(regexp_matches(openudidsha1, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{205F}\x{3000}]'), false) THEN 'OD' || openudidsha1 END,
      CASE WHEN coalesce(regexp_matches(androididsha1, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{205F}\x{3000}]'), false) THEN 'AD' || androididsha1 END
    ], lambda x: x IS NOT NULL)[1], '其他') AS user_id
  FROM ad_events e
),
located AS (
  SELECT * FROM (
    SELECT u.*,
      TRY_CAST(regexp_extract(u.long, '^[\x00-\x20]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[\x00-\x20]*$', 1) AS DOUBLE) AS px,
      TRY_CAST(regexp_extract(u.lat, '^[\x00-\x20]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[\x00-\x20]*$', 1) AS DOUBLE) AS py
    FROM users u
  ) WHERE px BETWEEN 73 AND 136 AND py BETWEEN 3 AND 53
),
points AS (
  SELECT DISTINCT px AS lon, py AS lat FROM located
  UNION
  SELECT DISTINCT lon, lat FROM area_answers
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
point_cells AS (
  SELECT lon, lat,
    array_to_string([substr('0123456789bcdefghjkmnpqrstuvwxyz', (((code >> (25 - 5 * j)) & 31) + 1)::INTEGER, 1)
                      FOR j IN range(6)], '') AS geohash
  FROM codes
),
event_cells AS (
  SELECT l.*, c.geohash FROM located l JOIN point_cells c ON l.px = c.lon AND l.py = c.lat
),
cell_counts AS (
  SELECT ec.geohash, count(*)::BIGINT AS events,
    CASE WHEN any_value(g.geohash) IS NULL THEN 'missing'
         WHEN coalesce(regexp_matches(any_value(g.areas), '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{205F}\x{3000}]'), false) THEN 'cached'
         ELSE 'empty' END AS state
  FROM event_cells ec LEFT JOIN geo_cells g ON ec.geohash = g.geohash
  GROUP BY ec.geohash
),
answered AS (
  SELECT c.geohash, arg_min(array_to_string(a.areas, ','), (a.lon, a.lat)) AS areas
  FROM area_answers a JOIN point_cells c ON a.lon = c.lon AND a.lat = c.lat
  GROUP BY c.geohash
),
resolved AS (
  SELECT n.geohash, a.areas FROM cell_counts n JOIN answered a ON n.geohash = a.geohash
  WHERE n.state <> 'cached'
)
SELECT g.geohash, g.areas FROM geo_cells g WHERE g.geohash NOT IN (SELECT geohash FROM resolved)
UNION ALL
SELECT geohash, areas FROM resolved

-- Rows failing each of eight rule checks, zeros kept; cells found by plain
-- bisection; written for DuckDB.
WITH RECURSIVE
users AS MATERIALIZED (
  SELECT e.*, row_number() OVER () AS sessionid_row, coalesce(list_filter([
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
flags AS (
  SELECT
    coalesce(requestmode, 0) NOT IN (1, 2, 3) AS requestmode_unknown,
    coalesce(processnode, 0) NOT IN (1, 2, 3) AS processnode_unknown,
    coalesce(client, 0) NOT IN (1, 2, 3) AS client_unknown,
    user_id = '其他' AS no_identifier,
    sessionid_row NOT IN (SELECT sessionid_row FROM event_cells) AS no_cell,
    NOT coalesce(regexp_matches(provincename, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{205F}\x{3000}]'), false) AS province_blank,
    (coalesce(isnan(winprice) OR abs(winprice) >= 1e22, false)
      OR coalesce(isnan(adpayment) OR abs(adpayment) >= 1e22, false)) AS price_unusable,
    coalesce(adspacetype, 0) <= 0 AS slot_type_nonpositive
  FROM users
)
SELECT * FROM (
  SELECT 'requestmode_unknown' AS "check", count_if(requestmode_unknown)::BIGINT AS failing_rows FROM flags
  UNION ALL SELECT 'processnode_unknown', count_if(processnode_unknown) FROM flags
  UNION ALL SELECT 'client_unknown', count_if(client_unknown) FROM flags
  UNION ALL SELECT 'no_identifier', count_if(no_identifier) FROM flags
  UNION ALL SELECT 'no_cell', count_if(no_cell) FROM flags
  UNION ALL SELECT 'province_blank', count_if(province_blank) FROM flags
  UNION ALL SELECT 'price_unusable', count_if(price_unusable) FROM flags
  UNION ALL SELECT 'slot_type_nonpositive', count_if(slot_type_nonpositive) FROM flags
)

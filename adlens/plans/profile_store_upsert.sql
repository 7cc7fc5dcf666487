-- The profile store after writing the day 20261130: stored history kept
-- except that day's rows of users with a new profile, plus one packed row
-- '(tag,weight),...' (tags in binary order) per user of the daily profiles;
-- written for DuckDB.
WITH RECURSIVE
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
dictionary_fields AS (
  SELECT line_no, regexp_split_to_array(line, '[ \t\n\x0B\f\r]') AS f
  FROM app_dictionary
),
dictionary AS (
  SELECT f[5] AS appid, arg_max(f[2], line_no) AS appname
  FROM dictionary_fields
  WHERE len(f) >= 5
  GROUP BY f[5]
),
area_tags AS (
  SELECT user_id, name AS tag FROM (
    SELECT ec.user_id, unnest(string_split(g.areas, ',')) AS name
    FROM event_cells ec JOIN geo_cells g ON ec.geohash = g.geohash
  ) WHERE coalesce(regexp_matches(name, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{205F}\x{3000}]'), false)
),
tags AS (
  SELECT user_id, CASE WHEN coalesce(adspacetype, 0) > 0 THEN printf('LC%02d', adspacetype) END AS tag FROM users
  UNION ALL
  SELECT user_id, CASE WHEN coalesce(regexp_matches(adspacetypename, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{205F}\x{3000}]'), false) THEN 'LN' || adspacetypename END FROM users
  UNION ALL
  SELECT user_id, 'CN' || coalesce(adplatformproviderid, 0)::VARCHAR FROM users
  UNION ALL
  SELECT u.user_id,
    'APP' || CASE WHEN coalesce(regexp_matches(u.appname, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{205F}\x{3000}]'), false) THEN u.appname
                  WHEN d.appid IS NOT NULL THEN d.appname
                  ELSE '其他' END
  FROM users u LEFT JOIN dictionary d ON coalesce(u.appid, '') = d.appid
  UNION ALL
  SELECT user_id, CASE coalesce(client, 0) WHEN 1 THEN 'D00010001' WHEN 2 THEN 'D00010002'
    WHEN 3 THEN 'D00010003' ELSE 'D00010004' END FROM users
  UNION ALL
  SELECT user_id, CASE coalesce(networkmannername, '') WHEN 'Wifi' THEN 'D00020001' WHEN '4G' THEN 'D00020002'
    WHEN '3G' THEN 'D00020003' WHEN '2G' THEN 'D00020004' ELSE 'D00020005' END FROM users
  UNION ALL
  SELECT user_id, CASE coalesce(ispname, '') WHEN '移动' THEN 'D00030001' WHEN '联通' THEN 'D00030002'
    WHEN '电信' THEN 'D00030003' ELSE 'D00030004' END FROM users
  UNION ALL
  SELECT user_id, 'K' || token FROM (
    SELECT user_id, unnest(string_split(keywords, '|')) AS token FROM users WHERE keywords IS NOT NULL
  )
  WHERE length(token) + length(regexp_replace(token, '[^\x{10000}-\x{10FFFF}]', '', 'g')) BETWEEN 3 AND 8
    AND token NOT IN (SELECT word FROM stopwords)
  UNION ALL
  SELECT user_id, CASE WHEN coalesce(regexp_matches(provincename, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{205F}\x{3000}]'), false) THEN 'ZP' || provincename END FROM users
  UNION ALL
  SELECT user_id, CASE WHEN coalesce(regexp_matches(cityname, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{205F}\x{3000}]'), false) THEN 'ZC' || cityname END FROM users
  UNION ALL
  SELECT user_id, tag FROM area_tags
),
profiles AS (
  SELECT user_id, tag, count(*)::BIGINT AS weight FROM tags WHERE tag IS NOT NULL GROUP BY user_id, tag
),
packed AS (
  SELECT user_id, string_agg('(' || tag || ',' || weight::VARCHAR || ')', ',' ORDER BY encode(tag)) AS tags
  FROM profiles
  GROUP BY user_id
)
SELECT h.user_id, h.day, h.tags
FROM profile_history h
WHERE NOT (h.day = '20261130' AND h.user_id IN (SELECT user_id FROM packed))
UNION ALL
SELECT user_id, '20261130' AS day, tags FROM packed

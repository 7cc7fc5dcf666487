-- Each identified event's ad slot, channel, app, device, keyword and region
-- tags on its first identifier (weight 1 each), plus its identifiers as
-- tags of weight 0, summed per (identifier, tag); written for DuckDB.
WITH ided AS (
  SELECT e.*, list_filter([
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
    ], lambda x: x IS NOT NULL) AS ids
  FROM ad_events e
),
firsts AS (
  SELECT *, ids[1] AS id FROM ided WHERE len(ids) > 0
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
tags AS (
  SELECT id, CASE WHEN coalesce(adspacetype, 0) > 0 THEN printf('LC%02d', adspacetype) END AS tag, 1 AS w FROM firsts
  UNION ALL
  SELECT id, CASE WHEN coalesce(regexp_matches(adspacetypename, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{205F}\x{3000}]'), false) THEN 'LN' || adspacetypename END, 1 FROM firsts
  UNION ALL
  SELECT id, 'CN' || coalesce(adplatformproviderid, 0)::VARCHAR, 1 FROM firsts
  UNION ALL
  SELECT f.id,
    'APP' || CASE WHEN coalesce(regexp_matches(f.appname, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{205F}\x{3000}]'), false) THEN f.appname
                  WHEN d.appid IS NOT NULL THEN d.appname
                  ELSE '其他' END, 1
  FROM firsts f LEFT JOIN dictionary d ON coalesce(f.appid, '') = d.appid
  UNION ALL
  SELECT id, CASE coalesce(client, 0) WHEN 1 THEN 'D00010001' WHEN 2 THEN 'D00010002'
    WHEN 3 THEN 'D00010003' ELSE 'D00010004' END, 1 FROM firsts
  UNION ALL
  SELECT id, CASE coalesce(networkmannername, '') WHEN 'Wifi' THEN 'D00020001' WHEN '4G' THEN 'D00020002'
    WHEN '3G' THEN 'D00020003' WHEN '2G' THEN 'D00020004' ELSE 'D00020005' END, 1 FROM firsts
  UNION ALL
  SELECT id, CASE coalesce(ispname, '') WHEN '移动' THEN 'D00030001' WHEN '联通' THEN 'D00030002'
    WHEN '电信' THEN 'D00030003' ELSE 'D00030004' END, 1 FROM firsts
  UNION ALL
  SELECT id, 'K' || token, 1 FROM (
    SELECT id, unnest(string_split(keywords, '|')) AS token FROM firsts WHERE keywords IS NOT NULL
  )
  WHERE length(token) + length(regexp_replace(token, '[^\x{10000}-\x{10FFFF}]', '', 'g')) BETWEEN 3 AND 8
    AND token NOT IN (SELECT word FROM stopwords)
  UNION ALL
  SELECT id, CASE WHEN coalesce(regexp_matches(provincename, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{205F}\x{3000}]'), false) THEN 'ZP' || provincename END, 1 FROM firsts
  UNION ALL
  SELECT id, CASE WHEN coalesce(regexp_matches(cityname, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{205F}\x{3000}]'), false) THEN 'ZC' || cityname END, 1 FROM firsts
  UNION ALL
  SELECT id, unnest(list_distinct(ids)), 0 FROM firsts
)
SELECT id, tag, sum(w)::BIGINT AS weight
FROM tags
WHERE tag IS NOT NULL
GROUP BY id, tag

-- Identifiers and events per merged identity (reachability labels); written
-- for DuckDB.
WITH RECURSIVE
ided AS (
  SELECT list_distinct(list_filter([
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
    ], lambda x: x IS NOT NULL)) AS ids,
    list_filter([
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
    ], lambda x: x IS NOT NULL)[1] AS first_id
  FROM ad_events
),
events_with_ids AS (
  SELECT ids, first_id FROM ided WHERE len(ids) > 0
),
links AS (
  SELECT DISTINCT first_id AS a, unnest(ids) AS b FROM events_with_ids
),
undirected AS (
  SELECT a, b FROM links UNION SELECT b, a FROM links
),
nodes AS (
  SELECT DISTINCT a AS id FROM undirected
),
reach(id, label) AS (
  SELECT id, id FROM nodes
  UNION
  SELECT u.b, r.label FROM reach r JOIN undirected u ON r.id = u.a
),
labels AS (
  SELECT id, min(label COLLATE "binary") AS component FROM reach GROUP BY id
),
event_counts AS (
  SELECT l.component, count(*)::BIGINT AS event_count
  FROM events_with_ids e JOIN labels l ON e.first_id = l.id
  GROUP BY l.component
)
SELECT c.component, c.id_count, coalesce(ev.event_count, 0)::BIGINT AS event_count
FROM (SELECT component, count(*)::BIGINT AS id_count FROM labels GROUP BY component) c
LEFT JOIN event_counts ev ON c.component = ev.component

-- Each event's app name: its own non-blank name, else the dictionary's,
-- else NULL, written for DuckDB.
WITH dictionary_fields AS (
  SELECT line_no, regexp_split_to_array(line, '[ \t\n\x0B\f\r]') AS f
  FROM app_dictionary
),
dictionary AS (
  SELECT f[5] AS appid, arg_max(f[2], line_no) AS appname
  FROM dictionary_fields
  WHERE len(f) >= 5
  GROUP BY f[5]
)
SELECT e.sessionid, e.appid,
  CASE
    WHEN e.appname IS NOT NULL AND e.appname <> ''
         AND regexp_matches(e.appname, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{205F}\x{3000}]')
      THEN e.appname
    ELSE d.appname
  END AS app
FROM ad_events e LEFT JOIN dictionary d ON coalesce(e.appid, '') = d.appid

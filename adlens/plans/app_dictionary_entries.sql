-- App id to app name from the dictionary text, the last line for an id
-- winning, written for DuckDB.
WITH dictionary_fields AS (
  SELECT line_no, regexp_split_to_array(line, '[ \t\n\x0B\f\r]') AS f
  FROM app_dictionary
)
SELECT f[5] AS appid, arg_max(f[2], line_no) AS app_name
FROM dictionary_fields
WHERE len(f) >= 5
GROUP BY f[5]

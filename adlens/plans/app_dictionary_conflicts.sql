-- App ids the dictionary maps to more than one name, with the name that
-- wins, written for DuckDB.
WITH dictionary_fields AS (
  SELECT line_no, regexp_split_to_array(line, '[ \t\n\x0B\f\r]') AS f
  FROM app_dictionary
)
SELECT f[5] AS appid, count(DISTINCT f[2])::BIGINT AS name_count, arg_max(f[2], line_no) AS kept_name
FROM dictionary_fields
WHERE len(f) >= 5
GROUP BY f[5]
HAVING count(DISTINCT f[2]) >= 2

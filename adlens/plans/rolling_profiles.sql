-- The day's profiles plus the stored earlier days, whose weights halve every
-- seven days; written for DuckDB.
WITH entries AS (
  SELECT user_id, date_diff('day', try_strptime(day, '%Y%m%d'), TIMESTAMP '2026-12-07') AS age,
    unnest(regexp_extract_all(tags, '\((.*?),(-?[0-9]+)\)(,|$)', 0)) AS entry
  FROM profile_history
  WHERE regexp_full_match(day, '[0-9]{8}')
),
parts AS (
  SELECT user_id, tag, weight::DOUBLE AS weight FROM ({{user_profiles_daily}})
  UNION ALL
  SELECT user_id, regexp_extract(entry, '^\((.*),(-?[0-9]+)\),?$', 1),
    regexp_extract(entry, '^\((.*),(-?[0-9]+)\),?$', 2)::BIGINT * pow(0.5, age / 7.0)
  FROM entries
  WHERE age > 0
)
SELECT user_id, tag, sum(weight) AS weight FROM parts WHERE user_id <> '其他' GROUP BY user_id, tag

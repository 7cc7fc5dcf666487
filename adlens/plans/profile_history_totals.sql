-- Stored profile entries '(tag,weight)' totalled per user and tag over all
-- stored days, with the number of days holding the tag; written for DuckDB.
WITH entries AS (
  SELECT user_id, day,
         unnest(regexp_extract_all(tags, '\((.*?),(-?[0-9]+)\)(,|$)', 0)) AS entry
  FROM profile_history
)
SELECT user_id,
       regexp_extract(entry, '^\((.*),(-?[0-9]+)\),?$', 1) AS tag,
       sum(regexp_extract(entry, '^\((.*),(-?[0-9]+)\),?$', 2)::BIGINT)::BIGINT AS weight,
       count(DISTINCT day)::INTEGER AS days
FROM entries
GROUP BY 1, 2

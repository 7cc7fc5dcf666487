-- The stored history after writing one packed profile per merged identity for
-- 2026-11-30; written for DuckDB.
WITH packed AS (
  SELECT component, string_agg('(' || tag || ',' || weight::VARCHAR || ')', ',' ORDER BY encode(tag)) AS tags
  FROM ({{unified_profiles_daily}})
  GROUP BY component
)
SELECT user_id, day, tags FROM profile_history h
WHERE NOT (day = '20261130' AND user_id IN (SELECT component FROM packed))
UNION ALL
SELECT component, '20261130', tags FROM packed

-- Each user's stored profile of the latest day; written for DuckDB.
SELECT user_id, max(day) AS day, arg_max(tags, day) AS tags
FROM profile_history
GROUP BY user_id

-- Event count per province and city (NULL read as the empty string),
-- written for DuckDB.
SELECT coalesce(provincename, '') AS provincename, coalesce(cityname, '') AS cityname,
       count(*)::BIGINT AS event_count
FROM ad_events
GROUP BY 1, 2

-- Each raw log line cut at every comma, empty fields kept, written for
-- DuckDB.
SELECT line, len(string_split(line, ','))::INTEGER AS field_count, string_split(line, ',') AS fields
FROM ad_log_lines

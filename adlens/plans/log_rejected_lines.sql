-- Raw log lines with fewer than 85 comma-separated fields, written for
-- DuckDB.
SELECT line, len(string_split(line, ','))::INTEGER AS field_count
FROM ad_log_lines
WHERE len(string_split(line, ',')) < 85

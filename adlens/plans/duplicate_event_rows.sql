-- Event rows that occur more than once (all columns equal, NULL equal to
-- NULL, NaN equal to NaN), with their number of copies, written for DuckDB.
SELECT sessionid, requestmode::INTEGER AS requestmode, requestdate, copies
FROM (
  SELECT e.*, count(*)::BIGINT AS copies
  FROM ad_events e
  GROUP BY ALL
)
WHERE copies >= 2

-- Seconds from the first timed request of a session to its next impression and
-- from there to its next click; written for DuckDB.
WITH timed AS (
  SELECT sessionid, coalesce(requestmode, 0) AS mode, coalesce(processnode, 0) AS node, coalesce(iseffective, 0) AS effective,
    epoch(try_cast(replace(requestdate, '/', '-') AS TIMESTAMP))::BIGINT AS moment
  FROM ad_events
  WHERE regexp_full_match(requestdate, '[0-9]{4}(-[0-9]{2}-|/[0-9]{2}/)[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
),
requests AS (
  SELECT sessionid, min(moment) AS request FROM timed WHERE mode = 1 AND node IN (1, 2, 3) AND moment IS NOT NULL GROUP BY sessionid
),
shown AS (
  SELECT r.sessionid, request, min(t.moment) AS impression
  FROM requests r LEFT JOIN timed t ON t.sessionid = r.sessionid AND mode = 2 AND effective = 1 AND t.moment >= request
  GROUP BY r.sessionid, request
),
clicked AS (
  SELECT s.sessionid, request, impression, min(t.moment) AS click
  FROM shown s LEFT JOIN timed t ON t.sessionid = s.sessionid AND mode = 3 AND effective = 1 AND t.moment >= impression
  GROUP BY s.sessionid, request, impression
)
SELECT sessionid, impression - request AS seconds_to_impression, click - impression AS seconds_to_click FROM clicked

-- Funnel, delivery, bid and spend measures per app name, the name taken
-- from the event or else from the app dictionary, written for DuckDB.
WITH dictionary_fields AS (
  SELECT line_no, regexp_split_to_array(line, '[ \t\n\x0B\f\r]') AS f
  FROM app_dictionary
),
dictionary AS (
  SELECT f[5] AS appid, arg_max(f[2], line_no) AS appname
  FROM dictionary_fields
  WHERE len(f) >= 5
  GROUP BY f[5]
),
named AS (
  SELECT e.*,
    CASE
      WHEN e.appname IS NOT NULL AND e.appname <> ''
           AND regexp_matches(e.appname, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{205F}\x{3000}]')
        THEN e.appname
      WHEN d.appid IS NOT NULL THEN d.appname
      ELSE 'unknow'
    END AS app
  FROM ad_events e LEFT JOIN dictionary d ON e.appid = d.appid
),
m AS (
  SELECT app,
  CASE WHEN coalesce(requestmode, 0) = 1 AND coalesce(processnode, 0) IN (1, 2, 3) THEN 1 ELSE 0 END AS raw_requests,
  CASE WHEN coalesce(requestmode, 0) = 1 AND coalesce(processnode, 0) IN (2, 3) THEN 1 ELSE 0 END AS valid_requests,
  CASE WHEN coalesce(requestmode, 0) = 1 AND coalesce(processnode, 0) = 3 THEN 1 ELSE 0 END AS ad_requests,
  CASE WHEN coalesce(iseffective, 0) = 1 AND coalesce(requestmode, 0) = 2 THEN 1 ELSE 0 END AS impressions,
  CASE WHEN coalesce(iseffective, 0) = 1 AND coalesce(requestmode, 0) = 3 THEN 1 ELSE 0 END AS clicks,
  CASE WHEN coalesce(iseffective, 0) = 1 AND coalesce(isbilling, 0) = 1 AND coalesce(isbid, 0) = 1 THEN 1 ELSE 0 END AS bids,
  CASE WHEN coalesce(iseffective, 0) = 1 AND coalesce(isbilling, 0) = 1 AND coalesce(isbid, 0) = 1
        AND coalesce(iswin, 0) = 1 AND coalesce(adorderid, 0) <> 0 THEN 1 ELSE 0 END AS wins,
  CASE WHEN coalesce(iseffective, 0) = 1 AND coalesce(isbilling, 0) = 1 AND coalesce(isbid, 0) = 1
        AND coalesce(iswin, 0) = 1 AND coalesce(adorderid, 0) <> 0
        AND NOT isnan(winprice) AND abs(winprice) < 1e22
       THEN winprice::DECIMAL(28, 6) ELSE 0 END AS win_cost,
  CASE WHEN coalesce(iseffective, 0) = 1 AND coalesce(isbilling, 0) = 1 AND coalesce(isbid, 0) = 1
        AND coalesce(iswin, 0) = 1 AND coalesce(adorderid, 0) <> 0
        AND NOT isnan(adpayment) AND abs(adpayment) < 1e22
       THEN adpayment::DECIMAL(28, 6) ELSE 0 END AS ad_payment
  FROM named
)
SELECT app,
  sum(raw_requests)::BIGINT AS raw_requests,
  sum(valid_requests)::BIGINT AS valid_requests,
  sum(ad_requests)::BIGINT AS ad_requests,
  sum(impressions)::BIGINT AS impressions,
  sum(clicks)::BIGINT AS clicks,
  sum(bids)::BIGINT AS bids,
  sum(wins)::BIGINT AS wins,
  sum(win_cost)::DOUBLE / 1000 AS win_cost,
  sum(ad_payment)::DOUBLE / 1000 AS ad_payment
FROM m
GROUP BY app

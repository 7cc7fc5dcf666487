-- Funnel, delivery, bid and spend measures per province and city, written
-- for DuckDB over the ad_events table.  Used by the tests as an independent
-- statement of what the region report returns.
SELECT
  coalesce(provincename, '') AS provincename,
  coalesce(cityname, '') AS cityname,
  sum(CASE WHEN coalesce(requestmode, 0) = 1 AND coalesce(processnode, 0) IN (1, 2, 3) THEN 1 ELSE 0 END)::BIGINT AS raw_requests,
  sum(CASE WHEN coalesce(requestmode, 0) = 1 AND coalesce(processnode, 0) IN (2, 3) THEN 1 ELSE 0 END)::BIGINT AS valid_requests,
  sum(CASE WHEN coalesce(requestmode, 0) = 1 AND coalesce(processnode, 0) = 3 THEN 1 ELSE 0 END)::BIGINT AS ad_requests,
  sum(CASE WHEN coalesce(iseffective, 0) = 1 AND coalesce(requestmode, 0) = 2 THEN 1 ELSE 0 END)::BIGINT AS impressions,
  sum(CASE WHEN coalesce(iseffective, 0) = 1 AND coalesce(requestmode, 0) = 3 THEN 1 ELSE 0 END)::BIGINT AS clicks,
  sum(CASE WHEN coalesce(iseffective, 0) = 1 AND coalesce(isbilling, 0) = 1 AND coalesce(isbid, 0) = 1 THEN 1 ELSE 0 END)::BIGINT AS bids,
  sum(CASE WHEN coalesce(iseffective, 0) = 1 AND coalesce(isbilling, 0) = 1 AND coalesce(isbid, 0) = 1
            AND coalesce(iswin, 0) = 1 AND coalesce(adorderid, 0) <> 0 THEN 1 ELSE 0 END)::BIGINT AS wins,
  (sum(CASE WHEN coalesce(iseffective, 0) = 1 AND coalesce(isbilling, 0) = 1 AND coalesce(isbid, 0) = 1
             AND coalesce(iswin, 0) = 1 AND coalesce(adorderid, 0) <> 0
             AND NOT isnan(winprice) AND abs(winprice) < 1e22
            THEN winprice::DECIMAL(28, 6) ELSE 0 END)::DOUBLE / 1000) AS win_cost,
  (sum(CASE WHEN coalesce(iseffective, 0) = 1 AND coalesce(isbilling, 0) = 1 AND coalesce(isbid, 0) = 1
             AND coalesce(iswin, 0) = 1 AND coalesce(adorderid, 0) <> 0
             AND NOT isnan(adpayment) AND abs(adpayment) < 1e22
            THEN adpayment::DECIMAL(28, 6) ELSE 0 END)::DOUBLE / 1000) AS ad_payment
FROM ad_events
GROUP BY 1, 2

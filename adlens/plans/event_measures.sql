-- Per-event funnel, delivery, bid and spend indicators, written for DuckDB.
SELECT
  sessionid,
  coalesce(requestmode, 0)::INTEGER AS requestmode,
  coalesce(processnode, 0)::INTEGER AS processnode,
  CASE WHEN coalesce(requestmode, 0) = 1 AND coalesce(processnode, 0) IN (1, 2, 3) THEN 1 ELSE 0 END::BIGINT AS raw_requests,
  CASE WHEN coalesce(requestmode, 0) = 1 AND coalesce(processnode, 0) IN (2, 3) THEN 1 ELSE 0 END::BIGINT AS valid_requests,
  CASE WHEN coalesce(requestmode, 0) = 1 AND coalesce(processnode, 0) = 3 THEN 1 ELSE 0 END::BIGINT AS ad_requests,
  CASE WHEN coalesce(iseffective, 0) = 1 AND coalesce(requestmode, 0) = 2 THEN 1 ELSE 0 END::BIGINT AS impressions,
  CASE WHEN coalesce(iseffective, 0) = 1 AND coalesce(requestmode, 0) = 3 THEN 1 ELSE 0 END::BIGINT AS clicks,
  CASE WHEN coalesce(iseffective, 0) = 1 AND coalesce(isbilling, 0) = 1 AND coalesce(isbid, 0) = 1 THEN 1 ELSE 0 END::BIGINT AS bids,
  CASE WHEN coalesce(iseffective, 0) = 1 AND coalesce(isbilling, 0) = 1 AND coalesce(isbid, 0) = 1
        AND coalesce(iswin, 0) = 1 AND coalesce(adorderid, 0) <> 0 THEN 1 ELSE 0 END::BIGINT AS wins,
  CASE WHEN coalesce(iseffective, 0) = 1 AND coalesce(isbilling, 0) = 1 AND coalesce(isbid, 0) = 1
        AND coalesce(iswin, 0) = 1 AND coalesce(adorderid, 0) <> 0
        AND NOT isnan(winprice) AND abs(winprice) < 1e22
       THEN winprice::DECIMAL(28, 6)::DOUBLE / 1000 ELSE 0.0 END AS win_cost,
  CASE WHEN coalesce(iseffective, 0) = 1 AND coalesce(isbilling, 0) = 1 AND coalesce(isbid, 0) = 1
        AND coalesce(iswin, 0) = 1 AND coalesce(adorderid, 0) <> 0
        AND NOT isnan(adpayment) AND abs(adpayment) < 1e22
       THEN adpayment::DECIMAL(28, 6)::DOUBLE / 1000 ELSE 0.0 END AS ad_payment
FROM ad_events

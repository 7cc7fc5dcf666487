-- Funnel, delivery, bid and spend measures per operating system, network
-- and carrier code, written for DuckDB.
WITH m AS (
  SELECT
    CASE coalesce(client, 0) WHEN 1 THEN 'D00010001' WHEN 2 THEN 'D00010002' WHEN 3 THEN 'D00010003'
      ELSE 'D00010004' END AS os_code,
    CASE coalesce(networkmannername, '') WHEN 'Wifi' THEN 'D00020001' WHEN '4G' THEN 'D00020002'
      WHEN '3G' THEN 'D00020003' WHEN '2G' THEN 'D00020004' ELSE 'D00020005' END AS network_code,
    CASE coalesce(ispname, '') WHEN '移动' THEN 'D00030001' WHEN '联通' THEN 'D00030002'
      WHEN '电信' THEN 'D00030003' ELSE 'D00030004' END AS carrier_code,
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
  FROM ad_events
)
SELECT os_code, network_code, carrier_code,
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
GROUP BY os_code, network_code, carrier_code

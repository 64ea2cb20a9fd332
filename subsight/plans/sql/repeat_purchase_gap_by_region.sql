-- Whole-day gaps between consecutive good orders per shopper region.
WITH r AS (
  SELECT DISTINCT s.id AS cid, s.region, o.id AS oid, o.createdat
  FROM shopper s JOIN order_customer l ON l.customerid = s.id JOIN shop_order o ON o.id = l.orderid
  WHERE o.status IN ('SUCCESS', 'APPROVED', 'AUTHORISING', 'PENDING', 'DISPATCHING')
), g AS (
  SELECT cid, region,
    CAST(floor(epoch_us(createdat - LAG(createdat) OVER (PARTITION BY cid ORDER BY createdat, oid)) / 86400000000.0) AS BIGINT) AS gap
  FROM r
)
SELECT region, COUNT(*) AS gaps, COUNT(DISTINCT cid) AS customers,
  CAST(quantile_disc(gap, 0.5) AS BIGINT) AS median_gap_days, AVG(gap) AS mean_gap_days
FROM g WHERE gap IS NOT NULL GROUP BY region

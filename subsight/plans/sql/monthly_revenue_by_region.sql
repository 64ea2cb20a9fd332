-- Charged revenue per charge month and order region, local and report currency.
WITH c AS (SELECT DISTINCT id, orderid, status, createdat FROM charge),
r AS (
  SELECT strftime(c.createdat, '%Y-%m') AS month, o.region, o.id AS oid, o.grandtotalprice, o.subtotalprice,
         o.creditdeductions, o.discountdeductions
  FROM c JOIN shop_order o ON o.id = c.orderid
  WHERE c.status = 'SUCCESS' AND o.status IN ('SUCCESS', 'APPROVED', 'AUTHORISING', 'PENDING', 'DISPATCHING') AND o.region IN ('US', 'UK', 'EU', 'SE')
)
SELECT month, region, COUNT(DISTINCT oid) AS orders,
  CAST(CAST(SUM(grandtotalprice) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2)) AS net_local,
  CAST(CAST(SUM(subtotalprice) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2)) AS gross_local,
  CAST(CAST(SUM(creditdeductions) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2)) AS credit_local,
  CAST(CAST(SUM(discountdeductions) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2)) AS discount_local,
  CAST(ROUND(CAST(SUM(grandtotalprice) AS DECIMAL(18,0)) * 0.01 *
    CASE region WHEN 'US' THEN 1.00 WHEN 'SE' THEN 0.12 WHEN 'UK' THEN 1.36 WHEN 'EU' THEN 1.10 END, 2) AS DECIMAL(18,2)) AS net_report
FROM r GROUP BY month, region

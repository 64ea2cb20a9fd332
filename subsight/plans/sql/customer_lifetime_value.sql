-- Charged orders, report-currency spend and tenure per customer.
WITH l AS (SELECT orderid, MIN(customerid) AS customerid FROM order_customer GROUP BY orderid),
o AS (
  SELECT * FROM shop_order o WHERE o.status IN ('SUCCESS', 'APPROVED', 'AUTHORISING', 'PENDING', 'DISPATCHING')
    AND EXISTS (SELECT 1 FROM charge c WHERE c.orderid = o.id AND c.status = 'SUCCESS')
)
SELECT l.customerid AS customer_id, COUNT(*) AS orders,
  CAST(ROUND(SUM(CAST(o.grandtotalprice AS DECIMAL(18,0)) * 0.01 * CASE o.region WHEN 'US' THEN 1.00 WHEN 'SE' THEN 0.12 WHEN 'UK' THEN 1.36 WHEN 'EU' THEN 1.10 END), 2) AS DECIMAL(18,2)) AS spend_report,
  MIN(o.createdat) AS first_order_at, MAX(o.createdat) AS last_order_at,
  CAST(CAST(MAX(o.createdat) AS DATE) - CAST(MIN(o.createdat) AS DATE) AS INTEGER) AS tenure_days
FROM o JOIN l ON l.orderid = o.id
WHERE l.customerid IS NOT NULL
GROUP BY l.customerid

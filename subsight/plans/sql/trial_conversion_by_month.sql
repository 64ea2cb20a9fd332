-- Customers by month of first trial order, and those with a later renewal.
WITH l AS (SELECT orderid, MIN(customerid) AS customerid FROM order_customer GROUP BY orderid),
o AS (SELECT DISTINCT id, tags, createdat FROM shop_order),
ft AS (
  SELECT l.customerid, MIN(o.createdat) AS first_trial
  FROM o JOIN l ON l.orderid = o.id
  WHERE l.customerid IS NOT NULL AND lower(o.tags) LIKE '%trial%'
  GROUP BY l.customerid
)
SELECT strftime(ft.first_trial, '%Y-%m') AS month, COUNT(*) AS trial_customers,
  COUNT(CASE WHEN EXISTS (SELECT 1 FROM o JOIN l ON l.orderid = o.id
                          WHERE l.customerid = ft.customerid AND lower(o.tags) LIKE '%renewal%'
                            AND o.createdat > ft.first_trial) THEN 1 END) AS converted,
  CAST(COUNT(CASE WHEN EXISTS (SELECT 1 FROM o JOIN l ON l.orderid = o.id
                          WHERE l.customerid = ft.customerid AND lower(o.tags) LIKE '%renewal%'
                            AND o.createdat > ft.first_trial) THEN 1 END) AS DOUBLE) / COUNT(*) AS conversion_rate
FROM ft GROUP BY strftime(ft.first_trial, '%Y-%m')

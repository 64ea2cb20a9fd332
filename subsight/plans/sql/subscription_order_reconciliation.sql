-- Subscriptions whose starting order is missing, another customer's, or unpaid.
WITH s AS (SELECT DISTINCT id, customerid, orderid, status FROM subscription),
k AS (
  SELECT s.*,
    CASE WHEN s.orderid IS NULL OR NOT EXISTS (SELECT 1 FROM shop_order o WHERE o.id = s.orderid) THEN 'no_order'
         WHEN NOT EXISTS (SELECT 1 FROM order_customer l WHERE l.orderid = s.orderid AND l.customerid = s.customerid) THEN 'other_customer'
         WHEN NOT EXISTS (SELECT 1 FROM charge c WHERE c.orderid = s.orderid AND c.status = 'SUCCESS') THEN 'unpaid' END AS problem
  FROM s
)
SELECT id AS subscription_id, customerid AS customer_id, orderid AS order_id, status, problem
FROM k WHERE problem IS NOT NULL

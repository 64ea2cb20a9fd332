-- OTP buyers who never held a subscription (NOT IN is null-aware).
SELECT l.customerid AS customer_id, COUNT(DISTINCT o.id) AS otp_orders,
       MIN(o.createdat) AS first_otp_at, MAX(o.createdat) AS last_otp_at
FROM order_customer l JOIN shop_order o ON o.id = l.orderid
WHERE l.customerid IS NOT NULL AND lower(o.tags) LIKE '%otp%'
  AND l.customerid NOT IN (SELECT customerid FROM subscription)
GROUP BY l.customerid

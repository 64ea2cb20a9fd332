-- OTP / trial / renewal / all rollups over orders times SUCCESS charges.
WITH r AS (
  SELECT s.id AS customer_id, o.tags, o.grandtotalprice AS price, o.createdat AS oc, c.createdat AS cc
  FROM shopper s
  JOIN order_customer l ON l.customerid = s.id
  JOIN shop_order o ON o.id = l.orderid
  JOIN charge c ON c.orderid = o.id AND c.status = 'SUCCESS'
), k AS (
  SELECT *,
    (tags LIKE '%otp%') AS is_otp,
    (tags LIKE '%trial%' OR (price < 2000 AND oc < TIMESTAMPTZ '2022-07-14 22:42:12.651+00')) AS is_trial,
    (tags LIKE '%renewal%' OR (tags NOT LIKE '%otp%' AND tags NOT LIKE '%trial%')
       OR (oc < TIMESTAMPTZ '2022-07-14 22:42:12.651+00' AND price > 2000)) AS is_renewal
  FROM r
)
SELECT customer_id,
  NULLIF(COUNT(CASE WHEN is_otp THEN 1 END), 0) AS num_otp_orders,
  SUM(CASE WHEN is_otp THEN price END) AS total_otp_spend,
  MAX(CASE WHEN is_otp THEN cc END) AS last_otp_order,
  NULLIF(COUNT(CASE WHEN is_trial THEN 1 END), 0) AS num_trial_orders,
  SUM(CASE WHEN is_trial THEN price END) AS total_trial_spend,
  MAX(CASE WHEN is_trial THEN oc END) AS last_trial_order,
  NULLIF(COUNT(CASE WHEN is_renewal THEN 1 END), 0) AS num_renewal_orders,
  SUM(CASE WHEN is_renewal THEN price END) AS total_renewal_spend,
  MAX(CASE WHEN is_renewal THEN cc END) AS last_renewal_order,
  COUNT(*) AS num_orders, SUM(price) AS total_spend, MAX(cc) AS last_order
FROM k GROUP BY customer_id

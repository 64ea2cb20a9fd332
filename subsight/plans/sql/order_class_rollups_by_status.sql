-- Rollups over orders selected by status, each charge of any status (or none).
WITH r AS (
  SELECT s.id AS customer_id, o.tags, o.grandtotalprice AS price, o.createdat AS oc, c.createdat AS cc
  FROM shopper s
  JOIN order_customer l ON l.customerid = s.id
  JOIN shop_order o ON o.id = l.orderid
  LEFT JOIN charge c ON c.orderid = o.id
  WHERE o.status NOT IN ('REJECTED', 'BYPASSED', 'FAILURE', 'INFERRED')
), k AS (
  SELECT *,
    (tags LIKE '%otp%' AND price >= 2000) AS is_otp,
    (tags LIKE '%trial%' OR price < 2000) AS is_trial,
    ((tags NOT LIKE '%otp%' AND tags NOT LIKE '%trial%')
       OR (price >= 2000 AND oc < TIMESTAMPTZ '2022-07-14 22:42:12.651+00')) AS is_renewal
  FROM r
)
SELECT customer_id,
  NULLIF(COUNT(CASE WHEN is_otp THEN 1 END), 0) AS num_otp_orders,
  SUM(CASE WHEN is_otp THEN price END) AS total_otp_spend,
  MAX(CASE WHEN is_otp THEN oc END) AS last_otp_order,
  MAX(CASE WHEN is_otp THEN cc END) AS last_otp_charge,
  NULLIF(COUNT(CASE WHEN is_trial THEN 1 END), 0) AS num_trial_orders,
  SUM(CASE WHEN is_trial THEN price END) AS total_trial_spend,
  MAX(CASE WHEN is_trial THEN oc END) AS last_trial_order,
  MAX(CASE WHEN is_trial THEN cc END) AS last_trial_charge,
  NULLIF(COUNT(CASE WHEN is_renewal THEN 1 END), 0) AS num_renewal_orders,
  SUM(CASE WHEN is_renewal THEN price END) AS total_renewal_spend,
  MAX(CASE WHEN is_renewal THEN oc END) AS last_renewal_order,
  MAX(CASE WHEN is_renewal THEN cc END) AS last_renewal_charge,
  COUNT(*) AS num_orders, SUM(price) AS total_spend, MAX(oc) AS last_order, MAX(cc) AS last_charge
FROM k GROUP BY customer_id

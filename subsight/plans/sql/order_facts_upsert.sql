-- One fact row per distinct order: its smallest linked customer and the
-- distinct charges, successful charges and charge times of the order.
WITH o AS (SELECT DISTINCT id, status, grandtotalprice, region, createdat FROM shop_order),
c AS (SELECT DISTINCT id, orderid, status, createdat FROM charge)
SELECT o.id AS order_id,
  (SELECT MIN(l.customerid) FROM order_customer l WHERE l.orderid = o.id) AS customer_id,
  o.status, o.grandtotalprice, o.region, o.createdat,
  (SELECT COUNT(DISTINCT c.id) FROM c WHERE c.orderid = o.id) AS charges,
  (SELECT COUNT(DISTINCT c.id) FROM c WHERE c.orderid = o.id AND c.status = 'SUCCESS') AS successful_charges,
  (SELECT MIN(c.createdat) FROM c WHERE c.orderid = o.id AND c.status = 'SUCCESS') AS first_success_at,
  (SELECT MAX(c.createdat) FROM c WHERE c.orderid = o.id) AS last_charge_at
FROM o

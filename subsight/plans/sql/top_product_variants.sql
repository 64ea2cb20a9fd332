-- Top 20 variants by units per order month on paid orders.
WITH p AS (
  SELECT o.id, strftime(o.createdat, '%Y-%m') AS month FROM shop_order o
  WHERE o.status IN ('SUCCESS', 'APPROVED', 'AUTHORISING', 'PENDING', 'DISPATCHING') AND EXISTS (SELECT 1 FROM charge c WHERE c.orderid = o.id AND c.status = 'SUCCESS')
), v AS (
  SELECT p.month, l.productvariantid, SUM(l.quantity) AS units, COUNT(DISTINCT l.orderid) AS orders
  FROM (SELECT DISTINCT * FROM order_variant) l JOIN p ON p.id = l.orderid
  GROUP BY p.month, l.productvariantid
), r AS (
  SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY month ORDER BY units DESC NULLS LAST, productvariantid) AS INTEGER) AS rank FROM v
)
SELECT month, rank, productvariantid, units, orders FROM r WHERE rank <= 20

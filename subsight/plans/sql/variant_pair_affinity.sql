-- Top 100 variant pairs bought together in paid orders, with lift.
WITH p AS (
  SELECT o.id FROM shop_order o WHERE o.status IN ('SUCCESS', 'APPROVED', 'AUTHORISING', 'PENDING', 'DISPATCHING')
    AND EXISTS (SELECT 1 FROM charge c WHERE c.orderid = o.id AND c.status = 'SUCCESS')
), b AS (
  SELECT DISTINCT l.orderid, l.productvariantid FROM order_variant l JOIN p ON p.id = l.orderid
  WHERE l.productvariantid IS NOT NULL AND (l.quantity IS NULL OR l.quantity > 0)
), tot AS (SELECT COUNT(DISTINCT orderid) AS n FROM b),
i AS (SELECT productvariantid, COUNT(*) AS n FROM b GROUP BY productvariantid),
pr AS (
  SELECT x.productvariantid AS variant_a, y.productvariantid AS variant_b, COUNT(*) AS orders_together
  FROM b x JOIN b y ON x.orderid = y.orderid AND x.productvariantid < y.productvariantid
  GROUP BY x.productvariantid, y.productvariantid
  ORDER BY orders_together DESC, variant_a, variant_b LIMIT 100
)
SELECT pr.variant_a, pr.variant_b, pr.orders_together, ia.n AS orders_a, ib.n AS orders_b,
  CAST(pr.orders_together * tot.n AS DOUBLE) / (ia.n * ib.n) AS lift
FROM pr JOIN i ia ON ia.productvariantid = pr.variant_a JOIN i ib ON ib.productvariantid = pr.variant_b, tot

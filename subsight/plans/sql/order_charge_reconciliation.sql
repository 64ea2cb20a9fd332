-- Orders whose status and charges disagree, first issue in rule order.
WITH c AS (SELECT DISTINCT id, orderid, status FROM charge),
agg AS (
  SELECT o.id AS order_id, o.status,
    COUNT(CASE WHEN c.status = 'SUCCESS' THEN 1 END) AS successful_charges,
    COUNT(CASE WHEN c.status IN ('REFUNDED', 'PARTIALLY_REFUNDED') THEN 1 END) AS refunded
  FROM (SELECT DISTINCT * FROM shop_order) o LEFT JOIN c ON c.orderid = o.id
  GROUP BY o.id, o.status
)
SELECT order_id, status, successful_charges, refunded,
  CASE WHEN status IN ('SUCCESS', 'APPROVED', 'AUTHORISING', 'PENDING', 'DISPATCHING') AND successful_charges = 0 THEN 'uncharged_good'
       WHEN (status IS NULL OR status NOT IN ('SUCCESS', 'APPROVED', 'AUTHORISING', 'PENDING', 'DISPATCHING')) AND successful_charges > 0 THEN 'charged_not_good'
       WHEN successful_charges > 1 THEN 'multi_charged' END AS issue
FROM agg
WHERE (status IN ('SUCCESS', 'APPROVED', 'AUTHORISING', 'PENDING', 'DISPATCHING') AND successful_charges = 0)
   OR ((status IS NULL OR status NOT IN ('SUCCESS', 'APPROVED', 'AUTHORISING', 'PENDING', 'DISPATCHING')) AND successful_charges > 0)
   OR successful_charges > 1

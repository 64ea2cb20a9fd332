-- Good orders (five-value status set) times each SUCCESS charge.
SELECT o.id AS order_id, c.id AS charge_id, o.status AS order_status, c.createdat AS charge_created,
       o.grandtotalprice, o.creditdeductions, o.discountdeductions, o.region
FROM shop_order o JOIN charge c ON c.orderid = o.id
WHERE o.status IN ('SUCCESS', 'APPROVED', 'AUTHORISING', 'PENDING', 'DISPATCHING') AND c.status = 'SUCCESS'

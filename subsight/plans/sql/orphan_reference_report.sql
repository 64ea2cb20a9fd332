-- Child rows whose reference matches no parent row, and NULL references.
SELECT 'order_customer.orderid' AS check_name, COUNT(CASE WHEN orderid IS NOT NULL AND orderid NOT IN (SELECT id FROM shop_order WHERE id IS NOT NULL) THEN 1 END) AS orphan_rows, COUNT(CASE WHEN orderid IS NULL THEN 1 END) AS null_refs FROM order_customer
UNION ALL SELECT 'order_customer.customerid', COUNT(CASE WHEN customerid IS NOT NULL AND customerid NOT IN (SELECT id FROM shopper WHERE id IS NOT NULL) THEN 1 END), COUNT(CASE WHEN customerid IS NULL THEN 1 END) FROM order_customer
UNION ALL SELECT 'charge.orderid', COUNT(CASE WHEN orderid IS NOT NULL AND orderid NOT IN (SELECT id FROM shop_order WHERE id IS NOT NULL) THEN 1 END), COUNT(CASE WHEN orderid IS NULL THEN 1 END) FROM charge
UNION ALL SELECT 'order_variant.orderid', COUNT(CASE WHEN orderid IS NOT NULL AND orderid NOT IN (SELECT id FROM shop_order WHERE id IS NOT NULL) THEN 1 END), COUNT(CASE WHEN orderid IS NULL THEN 1 END) FROM order_variant
UNION ALL SELECT 'subscription.customerid', COUNT(CASE WHEN customerid IS NOT NULL AND customerid NOT IN (SELECT id FROM shopper WHERE id IS NOT NULL) THEN 1 END), COUNT(CASE WHEN customerid IS NULL THEN 1 END) FROM subscription
UNION ALL SELECT 'subscription.orderid', COUNT(CASE WHEN orderid IS NOT NULL AND orderid NOT IN (SELECT id FROM shop_order WHERE id IS NOT NULL) THEN 1 END), COUNT(CASE WHEN orderid IS NULL THEN 1 END) FROM subscription
UNION ALL SELECT 'cancellation.customersubscriptionid', COUNT(CASE WHEN customersubscriptionid IS NOT NULL AND customersubscriptionid NOT IN (SELECT id FROM subscription WHERE id IS NOT NULL) THEN 1 END), COUNT(CASE WHEN customersubscriptionid IS NULL THEN 1 END) FROM cancellation
UNION ALL SELECT 'pause_log.customersubscriptionid', COUNT(CASE WHEN customersubscriptionid IS NOT NULL AND customersubscriptionid NOT IN (SELECT id FROM subscription WHERE id IS NOT NULL) THEN 1 END), COUNT(CASE WHEN customersubscriptionid IS NULL THEN 1 END) FROM pause_log
UNION ALL SELECT 'credit_log.customerid', COUNT(CASE WHEN customerid IS NOT NULL AND customerid NOT IN (SELECT id FROM shopper WHERE id IS NOT NULL) THEN 1 END), COUNT(CASE WHEN customerid IS NULL THEN 1 END) FROM credit_log
UNION ALL SELECT 'credit_log.orderid', COUNT(CASE WHEN orderid IS NOT NULL AND orderid NOT IN (SELECT id FROM shop_order WHERE id IS NOT NULL) THEN 1 END), COUNT(CASE WHEN orderid IS NULL THEN 1 END) FROM credit_log
UNION ALL SELECT 'shop_order.planid', COUNT(CASE WHEN planid IS NOT NULL AND planid NOT IN (SELECT id FROM catalog_plan WHERE id IS NOT NULL) THEN 1 END), COUNT(CASE WHEN planid IS NULL THEN 1 END) FROM shop_order
UNION ALL SELECT 'subscription.planid', COUNT(CASE WHEN planid IS NOT NULL AND planid NOT IN (SELECT id FROM catalog_plan WHERE id IS NOT NULL) THEN 1 END), COUNT(CASE WHEN planid IS NULL THEN 1 END) FROM subscription

-- Rows, NULLs, distinct values and empty strings per declared column.
SELECT 'shopper' AS table_name, 'id' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(id) AS nulls, COUNT(DISTINCT id) AS distinct_values, 0 AS empty_text FROM shopper
UNION ALL SELECT 'shopper' AS table_name, 'email' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(email) AS nulls, COUNT(DISTINCT email) AS distinct_values, COUNT(CASE WHEN email = '' THEN 1 END) AS empty_text FROM shopper
UNION ALL SELECT 'shopper' AS table_name, 'firstname' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(firstname) AS nulls, COUNT(DISTINCT firstname) AS distinct_values, COUNT(CASE WHEN firstname = '' THEN 1 END) AS empty_text FROM shopper
UNION ALL SELECT 'shopper' AS table_name, 'lastname' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(lastname) AS nulls, COUNT(DISTINCT lastname) AS distinct_values, COUNT(CASE WHEN lastname = '' THEN 1 END) AS empty_text FROM shopper
UNION ALL SELECT 'shopper' AS table_name, 'region' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(region) AS nulls, COUNT(DISTINCT region) AS distinct_values, COUNT(CASE WHEN region = '' THEN 1 END) AS empty_text FROM shopper
UNION ALL SELECT 'shopper' AS table_name, 'active' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(active) AS nulls, COUNT(DISTINCT active) AS distinct_values, 0 AS empty_text FROM shopper
UNION ALL SELECT 'shopper' AS table_name, 'credit' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(credit) AS nulls, COUNT(DISTINCT credit) AS distinct_values, 0 AS empty_text FROM shopper
UNION ALL SELECT 'shopper' AS table_name, 'createdat' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(createdat) AS nulls, COUNT(DISTINCT createdat) AS distinct_values, 0 AS empty_text FROM shopper
UNION ALL SELECT 'shop_order' AS table_name, 'id' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(id) AS nulls, COUNT(DISTINCT id) AS distinct_values, 0 AS empty_text FROM shop_order
UNION ALL SELECT 'shop_order' AS table_name, 'status' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(status) AS nulls, COUNT(DISTINCT status) AS distinct_values, COUNT(CASE WHEN status = '' THEN 1 END) AS empty_text FROM shop_order
UNION ALL SELECT 'shop_order' AS table_name, 'tags' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(tags) AS nulls, COUNT(DISTINCT tags) AS distinct_values, COUNT(CASE WHEN tags = '' THEN 1 END) AS empty_text FROM shop_order
UNION ALL SELECT 'shop_order' AS table_name, 'grandtotalprice' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(grandtotalprice) AS nulls, COUNT(DISTINCT grandtotalprice) AS distinct_values, 0 AS empty_text FROM shop_order
UNION ALL SELECT 'shop_order' AS table_name, 'subtotalprice' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(subtotalprice) AS nulls, COUNT(DISTINCT subtotalprice) AS distinct_values, 0 AS empty_text FROM shop_order
UNION ALL SELECT 'shop_order' AS table_name, 'creditdeductions' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(creditdeductions) AS nulls, COUNT(DISTINCT creditdeductions) AS distinct_values, 0 AS empty_text FROM shop_order
UNION ALL SELECT 'shop_order' AS table_name, 'discountdeductions' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(discountdeductions) AS nulls, COUNT(DISTINCT discountdeductions) AS distinct_values, 0 AS empty_text FROM shop_order
UNION ALL SELECT 'shop_order' AS table_name, 'planid' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(planid) AS nulls, COUNT(DISTINCT planid) AS distinct_values, 0 AS empty_text FROM shop_order
UNION ALL SELECT 'shop_order' AS table_name, 'region' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(region) AS nulls, COUNT(DISTINCT region) AS distinct_values, COUNT(CASE WHEN region = '' THEN 1 END) AS empty_text FROM shop_order
UNION ALL SELECT 'shop_order' AS table_name, 'shippingcountry' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(shippingcountry) AS nulls, COUNT(DISTINCT shippingcountry) AS distinct_values, COUNT(CASE WHEN shippingcountry = '' THEN 1 END) AS empty_text FROM shop_order
UNION ALL SELECT 'shop_order' AS table_name, 'billingcountry' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(billingcountry) AS nulls, COUNT(DISTINCT billingcountry) AS distinct_values, COUNT(CASE WHEN billingcountry = '' THEN 1 END) AS empty_text FROM shop_order
UNION ALL SELECT 'shop_order' AS table_name, 'createdat' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(createdat) AS nulls, COUNT(DISTINCT createdat) AS distinct_values, 0 AS empty_text FROM shop_order
UNION ALL SELECT 'order_customer' AS table_name, 'orderid' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(orderid) AS nulls, COUNT(DISTINCT orderid) AS distinct_values, 0 AS empty_text FROM order_customer
UNION ALL SELECT 'order_customer' AS table_name, 'customerid' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(customerid) AS nulls, COUNT(DISTINCT customerid) AS distinct_values, 0 AS empty_text FROM order_customer
UNION ALL SELECT 'charge' AS table_name, 'id' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(id) AS nulls, COUNT(DISTINCT id) AS distinct_values, 0 AS empty_text FROM charge
UNION ALL SELECT 'charge' AS table_name, 'orderid' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(orderid) AS nulls, COUNT(DISTINCT orderid) AS distinct_values, 0 AS empty_text FROM charge
UNION ALL SELECT 'charge' AS table_name, 'status' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(status) AS nulls, COUNT(DISTINCT status) AS distinct_values, COUNT(CASE WHEN status = '' THEN 1 END) AS empty_text FROM charge
UNION ALL SELECT 'charge' AS table_name, 'region' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(region) AS nulls, COUNT(DISTINCT region) AS distinct_values, COUNT(CASE WHEN region = '' THEN 1 END) AS empty_text FROM charge
UNION ALL SELECT 'charge' AS table_name, 'currency' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(currency) AS nulls, COUNT(DISTINCT currency) AS distinct_values, COUNT(CASE WHEN currency = '' THEN 1 END) AS empty_text FROM charge
UNION ALL SELECT 'charge' AS table_name, 'createdat' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(createdat) AS nulls, COUNT(DISTINCT createdat) AS distinct_values, 0 AS empty_text FROM charge
UNION ALL SELECT 'order_variant' AS table_name, 'id' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(id) AS nulls, COUNT(DISTINCT id) AS distinct_values, 0 AS empty_text FROM order_variant
UNION ALL SELECT 'order_variant' AS table_name, 'orderid' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(orderid) AS nulls, COUNT(DISTINCT orderid) AS distinct_values, 0 AS empty_text FROM order_variant
UNION ALL SELECT 'order_variant' AS table_name, 'productvariantid' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(productvariantid) AS nulls, COUNT(DISTINCT productvariantid) AS distinct_values, 0 AS empty_text FROM order_variant
UNION ALL SELECT 'order_variant' AS table_name, 'quantity' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(quantity) AS nulls, COUNT(DISTINCT quantity) AS distinct_values, 0 AS empty_text FROM order_variant
UNION ALL SELECT 'credit_log' AS table_name, 'id' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(id) AS nulls, COUNT(DISTINCT id) AS distinct_values, 0 AS empty_text FROM credit_log
UNION ALL SELECT 'credit_log' AS table_name, 'customerid' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(customerid) AS nulls, COUNT(DISTINCT customerid) AS distinct_values, 0 AS empty_text FROM credit_log
UNION ALL SELECT 'credit_log' AS table_name, 'orderid' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(orderid) AS nulls, COUNT(DISTINCT orderid) AS distinct_values, 0 AS empty_text FROM credit_log
UNION ALL SELECT 'credit_log' AS table_name, 'valueadded' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(valueadded) AS nulls, COUNT(DISTINCT valueadded) AS distinct_values, 0 AS empty_text FROM credit_log
UNION ALL SELECT 'credit_log' AS table_name, 'createdat' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(createdat) AS nulls, COUNT(DISTINCT createdat) AS distinct_values, 0 AS empty_text FROM credit_log
UNION ALL SELECT 'subscription' AS table_name, 'id' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(id) AS nulls, COUNT(DISTINCT id) AS distinct_values, 0 AS empty_text FROM subscription
UNION ALL SELECT 'subscription' AS table_name, 'customerid' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(customerid) AS nulls, COUNT(DISTINCT customerid) AS distinct_values, 0 AS empty_text FROM subscription
UNION ALL SELECT 'subscription' AS table_name, 'orderid' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(orderid) AS nulls, COUNT(DISTINCT orderid) AS distinct_values, 0 AS empty_text FROM subscription
UNION ALL SELECT 'subscription' AS table_name, 'planid' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(planid) AS nulls, COUNT(DISTINCT planid) AS distinct_values, 0 AS empty_text FROM subscription
UNION ALL SELECT 'subscription' AS table_name, 'status' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(status) AS nulls, COUNT(DISTINCT status) AS distinct_values, COUNT(CASE WHEN status = '' THEN 1 END) AS empty_text FROM subscription
UNION ALL SELECT 'subscription' AS table_name, 'region' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(region) AS nulls, COUNT(DISTINCT region) AS distinct_values, COUNT(CASE WHEN region = '' THEN 1 END) AS empty_text FROM subscription
UNION ALL SELECT 'subscription' AS table_name, 'createdat' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(createdat) AS nulls, COUNT(DISTINCT createdat) AS distinct_values, 0 AS empty_text FROM subscription
UNION ALL SELECT 'subscription' AS table_name, 'nextrenewal' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(nextrenewal) AS nulls, COUNT(DISTINCT nextrenewal) AS distinct_values, 0 AS empty_text FROM subscription
UNION ALL SELECT 'cancellation' AS table_name, 'id' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(id) AS nulls, COUNT(DISTINCT id) AS distinct_values, 0 AS empty_text FROM cancellation
UNION ALL SELECT 'cancellation' AS table_name, 'customersubscriptionid' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(customersubscriptionid) AS nulls, COUNT(DISTINCT customersubscriptionid) AS distinct_values, 0 AS empty_text FROM cancellation
UNION ALL SELECT 'cancellation' AS table_name, 'createdat' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(createdat) AS nulls, COUNT(DISTINCT createdat) AS distinct_values, 0 AS empty_text FROM cancellation
UNION ALL SELECT 'cancellation' AS table_name, 'usertype' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(usertype) AS nulls, COUNT(DISTINCT usertype) AS distinct_values, COUNT(CASE WHEN usertype = '' THEN 1 END) AS empty_text FROM cancellation
UNION ALL SELECT 'pause_log' AS table_name, 'customersubscriptionid' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(customersubscriptionid) AS nulls, COUNT(DISTINCT customersubscriptionid) AS distinct_values, 0 AS empty_text FROM pause_log
UNION ALL SELECT 'pause_log' AS table_name, 'createdat' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(createdat) AS nulls, COUNT(DISTINCT createdat) AS distinct_values, 0 AS empty_text FROM pause_log
UNION ALL SELECT 'catalog_plan' AS table_name, 'id' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(id) AS nulls, COUNT(DISTINCT id) AS distinct_values, 0 AS empty_text FROM catalog_plan
UNION ALL SELECT 'catalog_plan' AS table_name, 'title' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT(title) AS nulls, COUNT(DISTINCT title) AS distinct_values, COUNT(CASE WHEN title = '' THEN 1 END) AS empty_text FROM catalog_plan

-- Unused stored credit per region over customers active since 2021-01.
WITH active AS (
  SELECT DISTINCT s.id, s.region, s.credit
  FROM shopper s
  JOIN order_customer l ON s.id = l.customerid
  JOIN charge c ON c.orderid = l.orderid AND c.region = s.region
  WHERE s.email LIKE '%@%' AND s.email NOT LIKE '%@ourshop%' AND lower(s.firstname) NOT LIKE '%test%' AND lower(s.lastname) NOT LIKE '%test%'
    AND c.status = 'SUCCESS' AND strftime(c.createdat, '%Y-%m') >= '2021-01'
)
SELECT region, CAST(CAST(SUM(credit) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2)) AS unused_credit
FROM active GROUP BY region

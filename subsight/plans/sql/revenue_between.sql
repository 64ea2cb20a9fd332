-- Revenue of all orders dated 2024-01-01 .. 2024-06-14 (UTC days).
SELECT '2024-01-01' AS start_date, '2024-06-14' AS end_date,
       CAST(CAST(COALESCE(SUM(grandtotalprice), 0) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2)) AS total_revenue
FROM shop_order
WHERE CAST(createdat AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-06-14'

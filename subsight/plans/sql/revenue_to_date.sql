-- Revenue from 1 January to the day before the as-of date 2024-06-15.
SELECT strftime(date_trunc('year', DATE '2024-06-15'), '%Y-%m-%d') AS start_date,
       strftime(DATE '2024-06-15' - 1, '%Y-%m-%d') AS end_date,
       CAST(CAST(COALESCE(SUM(grandtotalprice), 0) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2)) AS total_revenue
FROM shop_order
WHERE CAST(createdat AS DATE) BETWEEN date_trunc('year', DATE '2024-06-15') AND DATE '2024-06-15' - 1

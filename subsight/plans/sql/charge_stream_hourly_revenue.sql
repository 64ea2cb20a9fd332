-- Hourly SUCCESS charges (each id once) per order region.
WITH c AS (SELECT DISTINCT id, orderid, createdat FROM charge WHERE status = 'SUCCESS')
SELECT strftime(c.createdat, '%Y-%m-%d %H:00') AS hour, o.region, COUNT(*) AS charges,
  CAST(CAST(COALESCE(SUM(o.grandtotalprice), 0) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2)) AS net_amount
FROM c JOIN shop_order o ON o.id = c.orderid
GROUP BY strftime(c.createdat, '%Y-%m-%d %H:00'), o.region

-- Orders whose first charge failed, recovered by a later SUCCESS charge.
WITH c AS (SELECT DISTINCT id, orderid, status, createdat FROM charge),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY orderid ORDER BY createdat, id) AS rn FROM c),
f AS (SELECT orderid, id, createdat FROM r WHERE rn = 1 AND status = 'FAILURE'),
rec AS (
  SELECT f.orderid, f.createdat AS failed_at,
    (SELECT MIN(r.createdat) FROM r WHERE r.orderid = f.orderid AND r.rn > 1 AND r.status = 'SUCCESS') AS recovered_at
  FROM f
), d AS (
  SELECT strftime(failed_at, '%Y-%m') AS month, recovered_at,
    CAST(floor(epoch_us(recovered_at - failed_at) / 86400000000.0) AS BIGINT) AS days
  FROM rec
)
SELECT month, COUNT(*) AS failed_orders, COUNT(recovered_at) AS recovered_orders,
  CAST(ROUND(CAST(COUNT(recovered_at) AS DECIMAL(20,0)) / COUNT(*), 4) AS DECIMAL(9,4)) AS recovery_rate,
  CAST(quantile_disc(days, 0.5) AS BIGINT) AS median_days_to_recover
FROM d GROUP BY month

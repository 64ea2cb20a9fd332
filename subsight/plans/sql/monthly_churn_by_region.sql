-- Monthly cancellations against subscriptions open at the month start.
WITH s AS (SELECT DISTINCT id, region, createdat FROM subscription),
ct AS (SELECT customersubscriptionid AS id, MIN(createdat) AS cancel_at FROM cancellation GROUP BY customersubscriptionid),
x AS (SELECT s.id, s.region, s.createdat, ct.cancel_at FROM s LEFT JOIN ct ON ct.id = s.id),
months AS (
  SELECT CAST(m AS DATE) AS m FROM range(
    (SELECT date_trunc('month', MIN(createdat)) FROM s),
    (SELECT date_trunc('month', MAX(createdat)) FROM s) + INTERVAL 1 MONTH, INTERVAL 1 MONTH) t(m)
), regions AS (SELECT DISTINCT region FROM s),
cells AS (
  SELECT months.m, regions.region,
    (SELECT COUNT(*) FROM x WHERE x.region IS NOT DISTINCT FROM regions.region AND x.createdat < months.m
       AND (x.cancel_at IS NULL OR x.cancel_at >= months.m)) AS open_at_start,
    (SELECT COUNT(*) FROM x WHERE x.region IS NOT DISTINCT FROM regions.region
       AND x.cancel_at >= months.m AND x.cancel_at < months.m + INTERVAL 1 MONTH) AS cancelled
  FROM months, regions
)
SELECT strftime(m, '%Y-%m') AS month, region, open_at_start, cancelled,
  CASE WHEN open_at_start > 0 THEN CAST(cancelled AS DOUBLE) / open_at_start END AS churn_rate
FROM cells WHERE open_at_start > 0 OR cancelled > 0

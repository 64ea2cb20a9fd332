-- Consecutive subscription pairs per customer by previous and next plan.
WITH s AS (SELECT DISTINCT id, customerid, planid, createdat FROM subscription
           WHERE customerid IS NOT NULL AND createdat IS NOT NULL),
q AS (
  SELECT customerid, planid AS to_planid, createdat,
    LAG(planid) OVER w AS from_planid, LAG(createdat) OVER w AS prev_at, LAG(id) OVER w AS prev_id
  FROM s WINDOW w AS (PARTITION BY customerid ORDER BY createdat, id)
)
SELECT from_planid, to_planid, COUNT(*) AS transitions, COUNT(DISTINCT customerid) AS customers,
  CAST(quantile_disc(CAST(floor(epoch_us(createdat - prev_at) / 86400000000.0) AS BIGINT), 0.5) AS BIGINT) AS median_gap_days
FROM q WHERE prev_id IS NOT NULL GROUP BY from_planid, to_planid

-- Kaplan-Meier survival per plan over 24 steps of 30 days, as of 2024-06-15 00:00 UTC.
WITH s AS (SELECT DISTINCT id, planid, createdat FROM subscription WHERE createdat <= TIMESTAMPTZ '2024-06-15 00:00:00+00'),
e AS (SELECT customersubscriptionid AS id, MIN(createdat) AS end_at FROM cancellation
      WHERE createdat <= TIMESTAMPTZ '2024-06-15 00:00:00+00' GROUP BY customersubscriptionid),
d AS (
  SELECT s.planid, e.end_at IS NOT NULL AS ended,
    GREATEST(0, CAST(floor(epoch_us(COALESCE(e.end_at, TIMESTAMPTZ '2024-06-15 00:00:00+00') - s.createdat) / 86400000000.0) AS BIGINT)) AS dur
  FROM s LEFT JOIN e ON e.id = s.id
), steps AS (SELECT CAST(i AS INTEGER) AS m FROM range(1, 25) t(i)),
plans AS (SELECT DISTINCT planid FROM d),
cells AS (
  SELECT p.planid, st.m,
    (SELECT COUNT(*) FROM d WHERE d.planid IS NOT DISTINCT FROM p.planid AND d.dur >= 30 * (st.m - 1)) AS at_risk,
    (SELECT COUNT(*) FROM d WHERE d.planid IS NOT DISTINCT FROM p.planid AND d.ended
       AND d.dur >= 30 * (st.m - 1) AND d.dur < 30 * st.m) AS ended
  FROM plans p, steps st
)
SELECT planid, m AS month_step, at_risk, ended,
  exp(SUM(ln(CASE WHEN at_risk = 0 THEN 1.0 ELSE 1.0 - CAST(ended AS DOUBLE) / at_risk END))
      OVER (PARTITION BY planid ORDER BY m)) AS survival
FROM cells

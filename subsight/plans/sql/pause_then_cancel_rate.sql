-- Paused subscriptions per plan and those cancelled within 90 days of the first pause.
WITH fp AS (SELECT customersubscriptionid AS id, MIN(createdat) AS first_pause FROM pause_log GROUP BY customersubscriptionid),
r AS (
  SELECT s.planid, fp.id,
    EXISTS (SELECT 1 FROM cancellation c WHERE c.customersubscriptionid = fp.id
            AND c.createdat >= fp.first_pause AND c.createdat <= fp.first_pause + INTERVAL 90 DAY) AS conv
  FROM fp JOIN (SELECT DISTINCT id, planid FROM subscription) s ON s.id = fp.id
)
SELECT planid, COUNT(*) AS paused, COUNT(CASE WHEN conv THEN 1 END) AS cancelled_90d,
  CAST(ROUND(CAST(COUNT(CASE WHEN conv THEN 1 END) AS DECIMAL(20,0)) / COUNT(*), 4) AS DECIMAL(9,4)) AS rate
FROM r GROUP BY planid

-- New subscriptions per creation month and plan title.
WITH s AS (SELECT DISTINCT * FROM subscription)
SELECT strftime(s.createdat, '%Y-%m') AS month, COALESCE(p.title, 'Unknown') AS title,
  COUNT(*) AS subscriptions, COUNT(DISTINCT s.customerid) AS customers,
  COUNT(CASE WHEN s.status = 'CANCELLED' THEN 1 END) AS cancelled_now,
  COUNT(CASE WHEN EXISTS (SELECT 1 FROM cancellation c WHERE c.customersubscriptionid = s.id) THEN 1 END) AS with_cancellation
FROM s LEFT JOIN catalog_plan p ON p.id = s.planid
GROUP BY strftime(s.createdat, '%Y-%m'), COALESCE(p.title, 'Unknown')

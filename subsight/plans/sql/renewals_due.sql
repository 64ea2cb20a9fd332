-- Live subscriptions due within 30 days of 2024-06-15 00:00 UTC, or overdue.
WITH s AS (SELECT DISTINCT * FROM subscription)
SELECT s.id AS subscription_id, s.customerid AS customer_id, sh.email, s.planid, s.status, s.nextrenewal,
  s.nextrenewal < TIMESTAMPTZ '2024-06-15 00:00:00+00' AS overdue,
  CAST(CAST(s.nextrenewal AS DATE) - DATE '2024-06-15' AS INTEGER) AS days_until
FROM s LEFT JOIN shopper sh ON sh.id = s.customerid
WHERE s.status IN ('ACTIVE', 'IMMINENT', 'OVERDUE', 'PENDING', 'UPCOMING') AND s.nextrenewal IS NOT NULL
  AND s.nextrenewal < TIMESTAMPTZ '2024-06-15 00:00:00+00' + INTERVAL 30 DAY

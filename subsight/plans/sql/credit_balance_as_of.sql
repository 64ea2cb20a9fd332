-- Ledger balance as of 2024-06-15 00:00 UTC next to the stored credit.
WITH g AS (SELECT DISTINCT id, customerid, valueadded, createdat FROM credit_log),
agg AS (
  SELECT customerid,
    COALESCE(SUM(CASE WHEN createdat <= TIMESTAMPTZ '2024-06-15 00:00:00+00' AND valueadded > 0 THEN valueadded END), 0) AS granted,
    COALESCE(-SUM(CASE WHEN createdat <= TIMESTAMPTZ '2024-06-15 00:00:00+00' AND valueadded < 0 THEN valueadded END), 0) AS used
  FROM g GROUP BY customerid
)
SELECT COALESCE(a.customerid, s.id) AS customer_id,
  COALESCE(a.granted, 0) AS granted, COALESCE(a.used, 0) AS used,
  COALESCE(a.granted, 0) - COALESCE(a.used, 0) AS ledger_balance,
  s.credit AS recorded_credit,
  (COALESCE(a.granted, 0) - COALESCE(a.used, 0)) = s.credit AS matches
FROM agg a FULL OUTER JOIN shopper s ON s.id = a.customerid

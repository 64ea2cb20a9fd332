-- Ledger balance per customer over distinct ledger entries.
WITH g AS (SELECT DISTINCT id, customerid, valueadded, createdat FROM credit_log WHERE customerid IS NOT NULL)
SELECT customerid AS customer_id,
  COALESCE(SUM(CASE WHEN valueadded > 0 THEN valueadded END), 0) AS granted,
  COALESCE(-SUM(CASE WHEN valueadded < 0 THEN valueadded END), 0) AS used,
  COALESCE(SUM(CASE WHEN valueadded > 0 THEN valueadded END), 0)
    - COALESCE(-SUM(CASE WHEN valueadded < 0 THEN valueadded END), 0) AS balance,
  COUNT(*) AS entries, MAX(createdat) AS last_entry_at
FROM g GROUP BY customerid

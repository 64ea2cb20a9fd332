-- Reporting status of every subscription of a known shopper.
SELECT s.id AS customer_id, u.id AS subscription_id,
  CASE WHEN u.status = 'CANCELLED' THEN 'CANCELLED' WHEN u.status = 'PAUSED' THEN 'PAUSED'
       WHEN u.status = 'REJECTED' THEN 'REJECTED' WHEN u.status = 'CORRUPTED' THEN 'PAUSED'
       WHEN u.status = 'FLAGGED' THEN 'FLAGGED' ELSE 'ACTIVE' END AS subscription_status
FROM shopper s JOIN subscription u ON s.id = u.customerid

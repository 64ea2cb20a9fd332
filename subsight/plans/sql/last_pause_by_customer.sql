-- Latest pause per shopper over all subscriptions.
SELECT s.id AS customer_id, MAX(p.createdat) AS last_pause_date
FROM shopper s JOIN subscription u ON s.id = u.customerid
JOIN pause_log p ON u.id = p.customersubscriptionid
GROUP BY s.id

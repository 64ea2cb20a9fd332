-- Latest cancellation per shopper over all subscriptions.
SELECT s.id AS customer_id, MAX(c.createdat) AS last_cancellation_date
FROM shopper s JOIN subscription u ON s.id = u.customerid
JOIN cancellation c ON u.id = c.customersubscriptionid
GROUP BY s.id

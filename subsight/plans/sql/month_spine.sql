-- Distinct creation months of all subscriptions.
SELECT DISTINCT strftime(createdat, '%Y-%m') AS month_year FROM subscription WHERE createdat IS NOT NULL

-- Refund share of distinct charges per charge month and region.
WITH c AS (SELECT DISTINCT id, status, region, createdat FROM charge)
SELECT strftime(createdat, '%Y-%m') AS month, region, COUNT(*) AS charges,
  COUNT(CASE WHEN status = 'REFUNDED' THEN 1 END) AS refunded,
  COUNT(CASE WHEN status = 'PARTIALLY_REFUNDED' THEN 1 END) AS partially_refunded,
  COUNT(CASE WHEN status = 'FAILURE' THEN 1 END) AS failed,
  CAST(COUNT(CASE WHEN status IN ('REFUNDED', 'PARTIALLY_REFUNDED') THEN 1 END) AS DOUBLE) / COUNT(*) AS refund_rate
FROM c GROUP BY strftime(createdat, '%Y-%m'), region

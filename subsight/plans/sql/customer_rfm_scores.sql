-- RFM quintile scores as of 2024-06-15 00:00 UTC.
WITH p AS (
  SELECT o.id, o.createdat, o.grandtotalprice FROM shop_order o
  WHERE o.status IN ('SUCCESS', 'APPROVED', 'AUTHORISING', 'PENDING', 'DISPATCHING') AND o.createdat <= TIMESTAMPTZ '2024-06-15 00:00:00+00'
    AND EXISTS (SELECT 1 FROM charge c WHERE c.orderid = o.id AND c.status = 'SUCCESS')
), m AS (
  SELECT l.customerid AS customer_id,
    CAST(floor(epoch_us(TIMESTAMPTZ '2024-06-15 00:00:00+00' - MAX(p.createdat)) / 86400000000.0) AS BIGINT) AS recency_days,
    COUNT(*) AS frequency, COALESCE(SUM(p.grandtotalprice), 0) AS monetary
  FROM p JOIN (SELECT DISTINCT orderid, customerid FROM order_customer WHERE customerid IS NOT NULL) l ON l.orderid = p.id
  GROUP BY l.customerid
), n AS (SELECT COUNT(*) AS n FROM m)
SELECT customer_id, recency_days, frequency, monetary,
  CAST(1 + floor(5 * (SELECT COUNT(*) FROM m m2 WHERE m2.recency_days > m.recency_days) / n.n) AS INTEGER) AS r_score,
  CAST(1 + floor(5 * (SELECT COUNT(*) FROM m m2 WHERE m2.frequency < m.frequency) / n.n) AS INTEGER) AS f_score,
  CAST(1 + floor(5 * (SELECT COUNT(*) FROM m m2 WHERE m2.monetary < m.monetary) / n.n) AS INTEGER) AS m_score
FROM m, n

-- Billing versus shipping country per order month and region.
WITH o AS (
  SELECT DISTINCT id, region, createdat,
    NULLIF(upper(regexp_replace(billingcountry, '^\s+|\s+$', '', 'g')), '') AS b,
    NULLIF(upper(regexp_replace(shippingcountry, '^\s+|\s+$', '', 'g')), '') AS s
  FROM shop_order
)
SELECT strftime(createdat, '%Y-%m') AS month, region, COUNT(*) AS orders,
  COUNT(CASE WHEN b IS NOT NULL AND s IS NOT NULL AND b <> s THEN 1 END) AS mismatched,
  COUNT(CASE WHEN b IS NULL OR s IS NULL THEN 1 END) AS missing
FROM o GROUP BY strftime(createdat, '%Y-%m'), region

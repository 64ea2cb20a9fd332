-- Normalised e-mail addresses held by two or more accounts.
WITH n AS (
  SELECT lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS email_norm, id, createdat FROM shopper
)
SELECT email_norm, COUNT(DISTINCT id) AS accounts, MIN(id) AS first_id, MIN(createdat) AS first_created
FROM n
WHERE email_norm IS NOT NULL AND email_norm <> '' AND email_norm LIKE '%@%'
GROUP BY email_norm
HAVING COUNT(DISTINCT id) >= 2

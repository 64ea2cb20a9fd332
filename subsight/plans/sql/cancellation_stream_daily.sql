-- Daily cancellations by canceller, each id once under its earliest createdat.
WITH r AS (
  SELECT id, createdat,
    COALESCE(NULLIF(lower(regexp_replace(usertype, '^\s+|\s+$', '', 'g')), ''), 'unknown') AS who
  FROM cancellation
), m AS (SELECT id, MIN(createdat) AS t FROM r GROUP BY id),
f AS (SELECT r.id, r.createdat, MIN(r.who) AS who FROM r JOIN m ON m.id = r.id AND r.createdat = m.t GROUP BY r.id, r.createdat)
SELECT strftime(createdat, '%Y-%m-%d') AS day, who, COUNT(*) AS cancellations
FROM f GROUP BY strftime(createdat, '%Y-%m-%d'), who

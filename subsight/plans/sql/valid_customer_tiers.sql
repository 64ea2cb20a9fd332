-- Every shopper flagged by the three validity tiers; NULL tests give false.
SELECT id, region,
  COALESCE(email LIKE '%@%' AND email NOT LIKE '%@ourshop%'
           AND lower(firstname) NOT LIKE '%test%' AND lower(lastname) NOT LIKE '%test%', false) AS is_basic,
  COALESCE(email LIKE '%@%' AND email NOT LIKE '%@ourshop%' AND email NOT LIKE '%no-mail%'
           AND lower(firstname) NOT LIKE '%test%' AND lower(lastname) NOT LIKE '%test%', false) AS is_standard,
  COALESCE(email LIKE '%@%' AND email NOT LIKE '%@ourshop%' AND email NOT LIKE '%no-mail%'
           AND lower(firstname) NOT LIKE '%test%' AND lower(lastname) NOT LIKE '%test%'
           AND lower(firstname) NOT LIKE '%-%' AND lower(firstname) NOT LIKE '%.%'
           AND lower(lastname) NOT LIKE '%-%' AND lower(lastname) NOT LIKE '%.%'
           AND NOT regexp_full_match(firstname, '[0-9]') AND NOT regexp_full_match(lastname, '[0-9]')
           AND firstname IS NOT NULL, false) AS is_strict
FROM shopper

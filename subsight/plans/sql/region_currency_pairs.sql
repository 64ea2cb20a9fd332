-- Distinct region and currency pairs on charges.
SELECT DISTINCT region, currency FROM charge

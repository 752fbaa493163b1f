-- Stored yield against a fresh computation at 2 places, every distinct harvest.
SELECT harvest_id, quantity, unit_type, yield_bushels, calculated_yield,
       CASE WHEN yield_bushels = calculated_yield THEN 'PASS' ELSE 'FAIL' END AS validation_status
FROM (SELECT DISTINCT harvest_id, quantity, unit_type, yield_bushels,
             CAST(quantity * CASE lower(rtrim(unit_type, ' ')) WHEN 'bushels' THEN CAST(1 AS DECIMAL(9,7)) WHEN 'tonnes' THEN CAST(36.7437 AS DECIMAL(9,7)) WHEN 'hundredweight' THEN CAST(1.667 AS DECIMAL(9,7)) WHEN 'kilograms' THEN CAST(0.0367437 AS DECIMAL(9,7)) ELSE CAST(1 AS DECIMAL(9,7)) END AS DECIMAL(12,2)) AS calculated_yield
      FROM harvests)

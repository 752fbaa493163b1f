-- Bushel equivalent of each distinct harvest: quantity x unit factor, rounded to 2 places.
SELECT harvest_id, quantity, unit_type,
       CAST(quantity * CASE lower(rtrim(unit_type, ' ')) WHEN 'bushels' THEN CAST(1 AS DECIMAL(9,7)) WHEN 'tonnes' THEN CAST(36.7437 AS DECIMAL(9,7)) WHEN 'hundredweight' THEN CAST(1.667 AS DECIMAL(9,7)) WHEN 'kilograms' THEN CAST(0.0367437 AS DECIMAL(9,7)) ELSE CAST(1 AS DECIMAL(9,7)) END AS DECIMAL(12,2)) AS yield_bushels
FROM (SELECT DISTINCT harvest_id, quantity, unit_type FROM harvests) AS h

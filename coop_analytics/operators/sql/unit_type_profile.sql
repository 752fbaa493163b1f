-- Each stored unit spelling with its normalised name, factor, recognition and distinct harvest count.
SELECT unit_type, lower(rtrim(unit_type, ' ')) AS normalized_unit, CASE lower(rtrim(unit_type, ' ')) WHEN 'bushels' THEN CAST(1 AS DECIMAL(9,7)) WHEN 'tonnes' THEN CAST(36.7437 AS DECIMAL(9,7)) WHEN 'hundredweight' THEN CAST(1.667 AS DECIMAL(9,7)) WHEN 'kilograms' THEN CAST(0.0367437 AS DECIMAL(9,7)) ELSE CAST(1 AS DECIMAL(9,7)) END AS factor,
       COALESCE(lower(rtrim(unit_type, ' ')) IN ('bushels', 'tonnes', 'hundredweight', 'kilograms'), false) AS recognized,
       COUNT(DISTINCT harvest_id) AS harvest_count
FROM harvests GROUP BY unit_type

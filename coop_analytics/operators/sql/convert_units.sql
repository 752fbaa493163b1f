-- Bushels with per-crop factors (standard ones as fallback), then tonnes, each rounded half away from zero.
WITH h AS (SELECT DISTINCT harvest_id, crop_type_id, quantity, unit_type FROM harvests),
uf AS (SELECT crop_type_id, lower(rtrim(unit, ' ')) AS u, MIN(bushels_per_unit) AS f FROM unit_factors GROUP BY 1, 2),
x AS (
    SELECT h.*, COALESCE(s.f, CASE lower(rtrim(unit_type, ' ')) WHEN 'bushels' THEN CAST(1 AS DECIMAL(9,7)) WHEN 'tonnes' THEN CAST(36.7437 AS DECIMAL(9,7)) WHEN 'hundredweight' THEN CAST(1.667 AS DECIMAL(9,7)) WHEN 'kilograms' THEN CAST(0.0367437 AS DECIMAL(9,7)) ELSE CAST(1 AS DECIMAL(9,7)) END) AS sf, COALESCE(t.f, CAST(36.7437 AS DECIMAL(14,7))) AS tf
    FROM h
    LEFT JOIN uf s ON s.crop_type_id = h.crop_type_id AND s.u = lower(rtrim(h.unit_type, ' '))
    LEFT JOIN uf t ON t.crop_type_id = h.crop_type_id AND t.u = 'tonnes'
),
b AS (SELECT *, CAST(quantity * sf AS DECIMAL(18,2)) AS bushels FROM x)
SELECT harvest_id, crop_type_id, quantity, unit_type, bushels, 'tonnes' AS target_unit,
       CAST(CAST(sign(bushels) * ((2 * abs(CAST(bushels * 100 AS HUGEINT)) * 1000000000 + CAST(tf * 10000000 AS HUGEINT))
                                  // (2 * CAST(tf * 10000000 AS HUGEINT))) AS DECIMAL(38,0))
            * CAST(0.0001 AS DECIMAL(5,4)) AS DECIMAL(18,4)) AS converted
FROM b

-- Yield per acre by the crop of the year before, the soil and the crop.
WITH h AS (
    SELECT DISTINCT harvest_id, field_id, crop_type_id, year(harvest_date) AS y, CAST(quantity * CASE lower(rtrim(unit_type, ' ')) WHEN 'bushels' THEN CAST(1 AS DECIMAL(9,7)) WHEN 'tonnes' THEN CAST(36.7437 AS DECIMAL(9,7)) WHEN 'hundredweight' THEN CAST(1.667 AS DECIMAL(9,7)) WHEN 'kilograms' THEN CAST(0.0367437 AS DECIMAL(9,7)) ELSE CAST(1 AS DECIMAL(9,7)) END AS DECIMAL(12,2)) AS bushels
    FROM harvests WHERE harvest_date IS NOT NULL
),
s AS (SELECT field_id, y, crop_type_id, sum(bushels) AS total FROM h GROUP BY ALL),
best AS (SELECT * FROM s QUALIFY row_number() OVER (PARTITION BY field_id, y ORDER BY total DESC, crop_type_id) = 1),
seasons AS (
    SELECT b.crop_type_id AS previous_crop_id, lower(trim(f.soil_type, ' ')) AS soil_type, a.crop_type_id, a.total, f.acreage
    FROM best a JOIN best b ON b.field_id = a.field_id AND b.y = a.y - 1 JOIN farm_fields f ON f.field_id = a.field_id
    WHERE f.acreage > 0
),
sums AS (
    SELECT previous_crop_id, soil_type, crop_type_id, count(*) AS season_count, CAST(sum(total) AS DECIMAL(22,2)) AS total_yield,
           CAST(sum(acreage) AS DECIMAL(20,2)) AS total_acreage
    FROM seasons GROUP BY ALL
)
SELECT *, CAST(sign(total_yield) * (CAST(abs(total_yield) * 100 AS HUGEINT) * 1000000 // CAST(total_acreage * 100 AS HUGEINT)) AS DECIMAL(38,0))
          * CAST(0.000001 AS DECIMAL(7,6)) AS yield_per_acre
FROM sums

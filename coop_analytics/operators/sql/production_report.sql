-- Production by year and crop, by year, by crop and over everything.
WITH h AS (
    SELECT DISTINCT harvest_id, field_id, crop_type_id, CAST(year(harvest_date) AS INTEGER) AS harvest_year, CAST(quantity * CASE lower(rtrim(unit_type, ' ')) WHEN 'bushels' THEN CAST(1 AS DECIMAL(9,7)) WHEN 'tonnes' THEN CAST(36.7437 AS DECIMAL(9,7)) WHEN 'hundredweight' THEN CAST(1.667 AS DECIMAL(9,7)) WHEN 'kilograms' THEN CAST(0.0367437 AS DECIMAL(9,7)) ELSE CAST(1 AS DECIMAL(9,7)) END AS DECIMAL(12,2)) AS y
    FROM harvests WHERE harvest_date IS NOT NULL
),
f AS (SELECT h.*, member_id, acreage FROM h JOIN farm_fields USING (field_id)),
levels AS (
    SELECT *, harvest_year AS gy, crop_type_id AS gc, 1 AS level FROM f
    UNION ALL SELECT *, harvest_year, NULL, 2 FROM f
    UNION ALL SELECT *, NULL, crop_type_id, 3 FROM f
    UNION ALL SELECT *, NULL, NULL, 4 FROM f
),
acres AS (
    SELECT level, gy, gc, sum(acreage) AS acreage
    FROM (SELECT DISTINCT level, gy, gc, field_id, acreage FROM levels) GROUP BY ALL
)
SELECT l.gy AS harvest_year, l.gc AS crop_type_id, CAST(sum(y) AS DECIMAL(22,2)) AS total_yield, count(*) AS harvest_count,
       count(DISTINCT field_id) AS field_count, count(DISTINCT member_id) AS member_count,
       CAST(first(a.acreage) AS DECIMAL(20,2)) AS harvested_acreage
FROM levels l JOIN acres a ON a.level = l.level AND a.gy IS NOT DISTINCT FROM l.gy AND a.gc IS NOT DISTINCT FROM l.gc
GROUP BY l.level, l.gy, l.gc

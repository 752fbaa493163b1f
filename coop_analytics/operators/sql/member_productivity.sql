-- Per member in the field table: fields, acreage, bushels and harvests.
WITH h AS (SELECT DISTINCT harvest_id, field_id, quantity, unit_type FROM harvests),
per_field AS (SELECT field_id, SUM(CAST(quantity * CASE lower(rtrim(unit_type, ' ')) WHEN 'bushels' THEN CAST(1 AS DECIMAL(9,7)) WHEN 'tonnes' THEN CAST(36.7437 AS DECIMAL(9,7)) WHEN 'hundredweight' THEN CAST(1.667 AS DECIMAL(9,7)) WHEN 'kilograms' THEN CAST(0.0367437 AS DECIMAL(9,7)) ELSE CAST(1 AS DECIMAL(9,7)) END AS DECIMAL(12,2))) AS y, COUNT(*) AS n FROM h GROUP BY field_id),
fm AS (SELECT member_id, COUNT(*) AS field_count, CAST(SUM(acreage) AS DECIMAL(20,2)) AS total_acreage FROM farm_fields GROUP BY member_id),
hm AS (SELECT f.member_id, CAST(SUM(p.y) AS DECIMAL(22,2)) AS total_yield, SUM(p.n) AS harvest_count
       FROM per_field p JOIN farm_fields f ON f.field_id = p.field_id GROUP BY f.member_id)
SELECT fm.member_id, CAST(fm.field_count AS BIGINT) AS field_count, fm.total_acreage, hm.total_yield,
       CAST(COALESCE(hm.harvest_count, 0) AS BIGINT) AS harvest_count
FROM fm LEFT JOIN hm ON hm.member_id = fm.member_id

-- Productivity per field whose member exists, over all years; yield per acre truncated at 6 places.
WITH h AS (SELECT DISTINCT harvest_id, field_id, harvest_date, quantity, unit_type FROM harvests),
per_field AS (
    SELECT field_id,
           CAST(SUM(CAST(quantity * CASE lower(rtrim(unit_type, ' ')) WHEN 'bushels' THEN CAST(1 AS DECIMAL(9,7)) WHEN 'tonnes' THEN CAST(36.7437 AS DECIMAL(9,7)) WHEN 'hundredweight' THEN CAST(1.667 AS DECIMAL(9,7)) WHEN 'kilograms' THEN CAST(0.0367437 AS DECIMAL(9,7)) ELSE CAST(1 AS DECIMAL(9,7)) END AS DECIMAL(12,2))) AS DECIMAL(22,2)) AS total_yield,
           COUNT(*) AS harvest_count,
           MAX(harvest_date) AS last_harvest_date
    FROM h GROUP BY field_id
)
SELECT f.field_id, f.field_name, m.member_number,
       m.first_name || ' ' || m.last_name AS member_name,
       f.acreage, c.name AS current_crop, p.total_yield,
       CASE WHEN f.acreage <> 0 THEN
           CAST(CAST((CAST(p.total_yield * 100 AS HUGEINT) * 1000000) // CAST(f.acreage * 100 AS HUGEINT)
                AS DECIMAL(32,0)) * CAST(0.000001 AS DECIMAL(7,6)) AS DECIMAL(38,6))
       END AS yield_per_acre,
       CAST(COALESCE(p.harvest_count, 0) AS BIGINT) AS harvest_count,
       p.last_harvest_date
FROM farm_fields f
JOIN member_accounts m ON m.member_id = f.member_id
LEFT JOIN crop_types c ON c.crop_type_id = f.current_crop_id
LEFT JOIN per_field p ON p.field_id = f.field_id

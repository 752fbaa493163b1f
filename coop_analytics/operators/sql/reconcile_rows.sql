-- Keyed diff of the legacy export (stored yields) and the harvest table (each id once).
WITH s AS (
    SELECT HarvestId AS harvest_id, FieldId AS field_id, CAST(CropTypeId AS BIGINT) AS crop_type_id,
           HarvestDate AS harvest_date, Quantity AS quantity, UnitType AS unit_type, YieldBushels AS yield_bushels,
           MoistureContent AS moisture_content, GradeCode AS grade_code, CreatedDate AS created_date
    FROM legacy_harvests
),
t AS (SELECT DISTINCT * FROM harvests),
j AS (
    SELECT COALESCE(s.harvest_id, t.harvest_id) AS harvest_id, s.harvest_id IS NOT NULL AS in_s,
           t.harvest_id IS NOT NULL AS in_t,
           list_sort(list_filter([
               CASE WHEN s.created_date IS DISTINCT FROM t.created_date THEN 'created_date' END,
               CASE WHEN s.crop_type_id IS DISTINCT FROM t.crop_type_id THEN 'crop_type_id' END,
               CASE WHEN s.field_id IS DISTINCT FROM t.field_id THEN 'field_id' END,
               CASE WHEN s.grade_code IS DISTINCT FROM t.grade_code THEN 'grade_code' END,
               CASE WHEN s.harvest_date IS DISTINCT FROM t.harvest_date THEN 'harvest_date' END,
               CASE WHEN s.moisture_content IS DISTINCT FROM t.moisture_content THEN 'moisture_content' END,
               CASE WHEN s.quantity IS DISTINCT FROM t.quantity THEN 'quantity' END,
               CASE WHEN s.unit_type IS DISTINCT FROM t.unit_type THEN 'unit_type' END,
               CASE WHEN s.yield_bushels IS DISTINCT FROM t.yield_bushels THEN 'yield_bushels' END],
               lambda x: x IS NOT NULL)) AS diffs
    FROM s FULL OUTER JOIN t ON s.harvest_id = t.harvest_id
)
SELECT harvest_id,
       CASE WHEN NOT in_t THEN 'missing' WHEN NOT in_s THEN 'extra' ELSE 'changed' END AS status,
       CASE WHEN in_s AND in_t THEN diffs END AS changed_columns
FROM j WHERE NOT in_t OR NOT in_s OR len(diffs) > 0

-- Distinct harvests breaking a table rule, with every reason in ascending order.
WITH h AS (SELECT DISTINCT * FROM harvests),
r AS (
    SELECT harvest_id, list_sort(list_filter([
        CASE WHEN field_id IS NULL THEN 'null_field_id' END,
        CASE WHEN crop_type_id IS NULL THEN 'null_crop_type_id' END,
        CASE WHEN harvest_date IS NULL THEN 'null_harvest_date' END,
        CASE WHEN quantity IS NULL THEN 'null_quantity' END,
        CASE WHEN unit_type IS NULL THEN 'null_unit_type' END,
        CASE WHEN length(unit_type) > 20 THEN 'long_unit_type' END,
        CASE WHEN length(grade_code) > 10 THEN 'long_grade_code' END,
        CASE WHEN field_id IS NOT NULL AND field_id NOT IN (SELECT field_id FROM farm_fields WHERE field_id IS NOT NULL)
             THEN 'unknown_field' END,
        CASE WHEN crop_type_id IS NOT NULL
                  AND crop_type_id NOT IN (SELECT crop_type_id FROM crop_types WHERE crop_type_id IS NOT NULL)
             THEN 'unknown_crop' END], lambda x: x IS NOT NULL)) AS reasons
    FROM h
)
SELECT harvest_id, reasons FROM r WHERE len(reasons) > 0

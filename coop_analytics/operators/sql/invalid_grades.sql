-- Harvests whose grade code is present but not a number fitting decimal(5,2).
SELECT DISTINCT harvest_id, field_id, grade_code FROM harvests
WHERE grade_code IS NOT NULL
  AND NOT (regexp_full_match(trim(grade_code, ' '), '[+-]?[0-9]+(\.[0-9]+)?')
           AND TRY_CAST(trim(grade_code, ' ') AS DECIMAL(5,2)) IS NOT NULL)

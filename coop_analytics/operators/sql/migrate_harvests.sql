-- Legacy harvests in target names, types and order, with the yield regenerated.
SELECT HarvestId AS harvest_id, FieldId AS field_id, CAST(CropTypeId AS BIGINT) AS crop_type_id,
       HarvestDate AS harvest_date, Quantity AS quantity, UnitType AS unit_type,
       CAST(Quantity * CASE lower(rtrim(UnitType, ' ')) WHEN 'bushels' THEN CAST(1 AS DECIMAL(9,7)) WHEN 'tonnes' THEN CAST(36.7437 AS DECIMAL(9,7)) WHEN 'hundredweight' THEN CAST(1.667 AS DECIMAL(9,7)) WHEN 'kilograms' THEN CAST(0.0367437 AS DECIMAL(9,7)) ELSE CAST(1 AS DECIMAL(9,7)) END AS DECIMAL(12,2)) AS yield_bushels,
       MoistureContent AS moisture_content, GradeCode AS grade_code, CreatedDate AS created_date
FROM legacy_harvests

-- Fields passing not-null, length and reference checks.
SELECT * FROM farm_fields f
WHERE member_id IS NOT NULL AND field_name IS NOT NULL AND acreage IS NOT NULL
  AND COALESCE(length(field_name) <= 100, true) AND COALESCE(length(soil_type) <= 50, true)
  AND COALESCE(length(irrigation_type) <= 50, true)
  AND EXISTS (SELECT 1 FROM member_accounts m WHERE m.member_id = f.member_id)
  AND (current_crop_id IS NULL OR EXISTS (SELECT 1 FROM crop_types c WHERE c.crop_type_id = f.current_crop_id))

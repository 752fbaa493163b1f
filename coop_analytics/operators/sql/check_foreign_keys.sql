-- Rows whose non-NULL foreign key matches no parent row.
SELECT DISTINCT 'FK_Fields_Member' AS constraint_name, field_id AS row_id, member_id AS missing_key
FROM farm_fields WHERE member_id IS NOT NULL AND member_id NOT IN (SELECT member_id FROM member_accounts WHERE member_id IS NOT NULL)
UNION ALL
SELECT DISTINCT 'FK_Fields_CurrentCrop', field_id, current_crop_id
FROM farm_fields WHERE current_crop_id IS NOT NULL AND current_crop_id NOT IN (SELECT crop_type_id FROM crop_types WHERE crop_type_id IS NOT NULL)
UNION ALL
SELECT DISTINCT 'FK_Harvests_Field', harvest_id, field_id
FROM harvests WHERE field_id IS NOT NULL AND field_id NOT IN (SELECT field_id FROM farm_fields WHERE field_id IS NOT NULL)
UNION ALL
SELECT DISTINCT 'FK_Harvests_CropType', harvest_id, crop_type_id
FROM harvests WHERE crop_type_id IS NOT NULL AND crop_type_id NOT IN (SELECT crop_type_id FROM crop_types WHERE crop_type_id IS NOT NULL)
UNION ALL
SELECT DISTINCT 'FK_Prices_CropType', price_id, crop_type_id
FROM commodity_prices WHERE crop_type_id IS NOT NULL AND crop_type_id NOT IN (SELECT crop_type_id FROM crop_types WHERE crop_type_id IS NOT NULL)

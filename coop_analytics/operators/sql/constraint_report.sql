-- Every constraint check across the domain tables, zero counts included.
SELECT 'crop_types' AS table_name, 'not_null' AS check_name, 'crop_type_id' AS column_name, COUNT(*) FILTER (WHERE crop_type_id IS NULL) AS issue_count FROM crop_types
UNION ALL
SELECT 'crop_types' AS table_name, 'not_null' AS check_name, 'name' AS column_name, COUNT(*) FILTER (WHERE name IS NULL) AS issue_count FROM crop_types
UNION ALL
SELECT 'crop_types' AS table_name, 'not_null' AS check_name, 'growing_season' AS column_name, COUNT(*) FILTER (WHERE growing_season IS NULL) AS issue_count FROM crop_types
UNION ALL
SELECT 'crop_types' AS table_name, 'not_null' AS check_name, 'days_to_maturity' AS column_name, COUNT(*) FILTER (WHERE days_to_maturity IS NULL) AS issue_count FROM crop_types
UNION ALL
SELECT 'member_accounts' AS table_name, 'not_null' AS check_name, 'member_id' AS column_name, COUNT(*) FILTER (WHERE member_id IS NULL) AS issue_count FROM member_accounts
UNION ALL
SELECT 'member_accounts' AS table_name, 'not_null' AS check_name, 'member_number' AS column_name, COUNT(*) FILTER (WHERE member_number IS NULL) AS issue_count FROM member_accounts
UNION ALL
SELECT 'member_accounts' AS table_name, 'not_null' AS check_name, 'first_name' AS column_name, COUNT(*) FILTER (WHERE first_name IS NULL) AS issue_count FROM member_accounts
UNION ALL
SELECT 'member_accounts' AS table_name, 'not_null' AS check_name, 'last_name' AS column_name, COUNT(*) FILTER (WHERE last_name IS NULL) AS issue_count FROM member_accounts
UNION ALL
SELECT 'member_accounts' AS table_name, 'not_null' AS check_name, 'membership_date' AS column_name, COUNT(*) FILTER (WHERE membership_date IS NULL) AS issue_count FROM member_accounts
UNION ALL
SELECT 'farm_fields' AS table_name, 'not_null' AS check_name, 'field_id' AS column_name, COUNT(*) FILTER (WHERE field_id IS NULL) AS issue_count FROM farm_fields
UNION ALL
SELECT 'farm_fields' AS table_name, 'not_null' AS check_name, 'member_id' AS column_name, COUNT(*) FILTER (WHERE member_id IS NULL) AS issue_count FROM farm_fields
UNION ALL
SELECT 'farm_fields' AS table_name, 'not_null' AS check_name, 'field_name' AS column_name, COUNT(*) FILTER (WHERE field_name IS NULL) AS issue_count FROM farm_fields
UNION ALL
SELECT 'farm_fields' AS table_name, 'not_null' AS check_name, 'acreage' AS column_name, COUNT(*) FILTER (WHERE acreage IS NULL) AS issue_count FROM farm_fields
UNION ALL
SELECT 'harvests' AS table_name, 'not_null' AS check_name, 'harvest_id' AS column_name, COUNT(*) FILTER (WHERE harvest_id IS NULL) AS issue_count FROM harvests
UNION ALL
SELECT 'harvests' AS table_name, 'not_null' AS check_name, 'field_id' AS column_name, COUNT(*) FILTER (WHERE field_id IS NULL) AS issue_count FROM harvests
UNION ALL
SELECT 'harvests' AS table_name, 'not_null' AS check_name, 'crop_type_id' AS column_name, COUNT(*) FILTER (WHERE crop_type_id IS NULL) AS issue_count FROM harvests
UNION ALL
SELECT 'harvests' AS table_name, 'not_null' AS check_name, 'harvest_date' AS column_name, COUNT(*) FILTER (WHERE harvest_date IS NULL) AS issue_count FROM harvests
UNION ALL
SELECT 'harvests' AS table_name, 'not_null' AS check_name, 'quantity' AS column_name, COUNT(*) FILTER (WHERE quantity IS NULL) AS issue_count FROM harvests
UNION ALL
SELECT 'harvests' AS table_name, 'not_null' AS check_name, 'unit_type' AS column_name, COUNT(*) FILTER (WHERE unit_type IS NULL) AS issue_count FROM harvests
UNION ALL
SELECT 'commodity_prices' AS table_name, 'not_null' AS check_name, 'price_id' AS column_name, COUNT(*) FILTER (WHERE price_id IS NULL) AS issue_count FROM commodity_prices
UNION ALL
SELECT 'commodity_prices' AS table_name, 'not_null' AS check_name, 'crop_type_id' AS column_name, COUNT(*) FILTER (WHERE crop_type_id IS NULL) AS issue_count FROM commodity_prices
UNION ALL
SELECT 'commodity_prices' AS table_name, 'not_null' AS check_name, 'market_date' AS column_name, COUNT(*) FILTER (WHERE market_date IS NULL) AS issue_count FROM commodity_prices
UNION ALL
SELECT 'commodity_prices' AS table_name, 'not_null' AS check_name, 'price_per_bushel' AS column_name, COUNT(*) FILTER (WHERE price_per_bushel IS NULL) AS issue_count FROM commodity_prices
UNION ALL
SELECT 'fertilizer_stock' AS table_name, 'not_null' AS check_name, 'stock_id' AS column_name, COUNT(*) FILTER (WHERE stock_id IS NULL) AS issue_count FROM fertilizer_stock
UNION ALL
SELECT 'fertilizer_stock' AS table_name, 'not_null' AS check_name, 'product_name' AS column_name, COUNT(*) FILTER (WHERE product_name IS NULL) AS issue_count FROM fertilizer_stock
UNION ALL
SELECT 'fertilizer_stock' AS table_name, 'not_null' AS check_name, 'quantity_on_hand' AS column_name, COUNT(*) FILTER (WHERE quantity_on_hand IS NULL) AS issue_count FROM fertilizer_stock
UNION ALL
SELECT 'fertilizer_stock' AS table_name, 'not_null' AS check_name, 'unit' AS column_name, COUNT(*) FILTER (WHERE unit IS NULL) AS issue_count FROM fertilizer_stock
UNION ALL
SELECT 'fertilizer_stock' AS table_name, 'not_null' AS check_name, 'cost_per_unit' AS column_name, COUNT(*) FILTER (WHERE cost_per_unit IS NULL) AS issue_count FROM fertilizer_stock
UNION ALL
SELECT 'crop_types', 'length', 'name', COUNT(*) FILTER (WHERE length(name) > 100) FROM crop_types
UNION ALL
SELECT 'crop_types', 'length', 'growing_season', COUNT(*) FILTER (WHERE length(growing_season) > 50) FROM crop_types
UNION ALL
SELECT 'crop_types', 'length', 'water_requirement', COUNT(*) FILTER (WHERE length(water_requirement) > 20) FROM crop_types
UNION ALL
SELECT 'member_accounts', 'length', 'member_number', COUNT(*) FILTER (WHERE length(member_number) > 20) FROM member_accounts
UNION ALL
SELECT 'member_accounts', 'length', 'first_name', COUNT(*) FILTER (WHERE length(first_name) > 50) FROM member_accounts
UNION ALL
SELECT 'member_accounts', 'length', 'last_name', COUNT(*) FILTER (WHERE length(last_name) > 50) FROM member_accounts
UNION ALL
SELECT 'member_accounts', 'length', 'email', COUNT(*) FILTER (WHERE length(email) > 100) FROM member_accounts
UNION ALL
SELECT 'member_accounts', 'length', 'phone_number', COUNT(*) FILTER (WHERE length(phone_number) > 20) FROM member_accounts
UNION ALL
SELECT 'member_accounts', 'length', 'address', COUNT(*) FILTER (WHERE length(address) > 200) FROM member_accounts
UNION ALL
SELECT 'member_accounts', 'length', 'city', COUNT(*) FILTER (WHERE length(city) > 50) FROM member_accounts
UNION ALL
SELECT 'member_accounts', 'length', 'state', COUNT(*) FILTER (WHERE length(state) > 2) FROM member_accounts
UNION ALL
SELECT 'member_accounts', 'length', 'zip_code', COUNT(*) FILTER (WHERE length(zip_code) > 10) FROM member_accounts
UNION ALL
SELECT 'member_accounts', 'length', 'status', COUNT(*) FILTER (WHERE length(status) > 20) FROM member_accounts
UNION ALL
SELECT 'farm_fields', 'length', 'field_name', COUNT(*) FILTER (WHERE length(field_name) > 100) FROM farm_fields
UNION ALL
SELECT 'farm_fields', 'length', 'soil_type', COUNT(*) FILTER (WHERE length(soil_type) > 50) FROM farm_fields
UNION ALL
SELECT 'farm_fields', 'length', 'irrigation_type', COUNT(*) FILTER (WHERE length(irrigation_type) > 50) FROM farm_fields
UNION ALL
SELECT 'harvests', 'length', 'unit_type', COUNT(*) FILTER (WHERE length(unit_type) > 20) FROM harvests
UNION ALL
SELECT 'harvests', 'length', 'grade_code', COUNT(*) FILTER (WHERE length(grade_code) > 10) FROM harvests
UNION ALL
SELECT 'commodity_prices', 'length', 'market_name', COUNT(*) FILTER (WHERE length(market_name) > 100) FROM commodity_prices
UNION ALL
SELECT 'fertilizer_stock', 'length', 'product_name', COUNT(*) FILTER (WHERE length(product_name) > 100) FROM fertilizer_stock
UNION ALL
SELECT 'fertilizer_stock', 'length', 'manufacturer_name', COUNT(*) FILTER (WHERE length(manufacturer_name) > 100) FROM fertilizer_stock
UNION ALL
SELECT 'fertilizer_stock', 'length', 'unit', COUNT(*) FILTER (WHERE length(unit) > 20) FROM fertilizer_stock
UNION ALL
SELECT 'crop_types', 'unique', 'crop_type_id', COALESCE((SELECT SUM(n) FROM (SELECT COUNT(*) AS n FROM crop_types WHERE crop_type_id IS NOT NULL GROUP BY crop_type_id HAVING COUNT(*) > 1)), 0)
UNION ALL
SELECT 'member_accounts', 'unique', 'member_id', COALESCE((SELECT SUM(n) FROM (SELECT COUNT(*) AS n FROM member_accounts WHERE member_id IS NOT NULL GROUP BY member_id HAVING COUNT(*) > 1)), 0)
UNION ALL
SELECT 'member_accounts', 'unique', 'member_number', COALESCE((SELECT SUM(n) FROM (SELECT COUNT(*) AS n FROM member_accounts WHERE member_number IS NOT NULL GROUP BY member_number HAVING COUNT(*) > 1)), 0)
UNION ALL
SELECT 'farm_fields', 'unique', 'field_id', COALESCE((SELECT SUM(n) FROM (SELECT COUNT(*) AS n FROM farm_fields WHERE field_id IS NOT NULL GROUP BY field_id HAVING COUNT(*) > 1)), 0)
UNION ALL
SELECT 'harvests', 'unique', 'harvest_id', COALESCE((SELECT SUM(n) FROM (SELECT COUNT(*) AS n FROM harvests WHERE harvest_id IS NOT NULL GROUP BY harvest_id HAVING COUNT(*) > 1)), 0)
UNION ALL
SELECT 'commodity_prices', 'unique', 'price_id', COALESCE((SELECT SUM(n) FROM (SELECT COUNT(*) AS n FROM commodity_prices WHERE price_id IS NOT NULL GROUP BY price_id HAVING COUNT(*) > 1)), 0)
UNION ALL
SELECT 'fertilizer_stock', 'unique', 'stock_id', COALESCE((SELECT SUM(n) FROM (SELECT COUNT(*) AS n FROM fertilizer_stock WHERE stock_id IS NOT NULL GROUP BY stock_id HAVING COUNT(*) > 1)), 0)
UNION ALL
SELECT 'farm_fields', 'foreign_key', 'FK_Fields_Member', COUNT(*) FROM farm_fields WHERE member_id IS NOT NULL AND member_id NOT IN (SELECT member_id FROM member_accounts WHERE member_id IS NOT NULL)
UNION ALL
SELECT 'farm_fields', 'foreign_key', 'FK_Fields_CurrentCrop', COUNT(*) FROM farm_fields WHERE current_crop_id IS NOT NULL AND current_crop_id NOT IN (SELECT crop_type_id FROM crop_types WHERE crop_type_id IS NOT NULL)
UNION ALL
SELECT 'harvests', 'foreign_key', 'FK_Harvests_Field', COUNT(*) FROM harvests WHERE field_id IS NOT NULL AND field_id NOT IN (SELECT field_id FROM farm_fields WHERE field_id IS NOT NULL)
UNION ALL
SELECT 'harvests', 'foreign_key', 'FK_Harvests_CropType', COUNT(*) FROM harvests WHERE crop_type_id IS NOT NULL AND crop_type_id NOT IN (SELECT crop_type_id FROM crop_types WHERE crop_type_id IS NOT NULL)
UNION ALL
SELECT 'commodity_prices', 'foreign_key', 'FK_Prices_CropType', COUNT(*) FROM commodity_prices WHERE crop_type_id IS NOT NULL AND crop_type_id NOT IN (SELECT crop_type_id FROM crop_types WHERE crop_type_id IS NOT NULL)

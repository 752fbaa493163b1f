-- NULL counts of every NOT NULL column of the six domain tables.
SELECT 'crop_types' AS table_name, 'crop_type_id' AS column_name, COUNT(*) FILTER (WHERE crop_type_id IS NULL) AS issue_count FROM crop_types
UNION ALL
SELECT 'crop_types' AS table_name, 'name' AS column_name, COUNT(*) FILTER (WHERE name IS NULL) AS issue_count FROM crop_types
UNION ALL
SELECT 'crop_types' AS table_name, 'growing_season' AS column_name, COUNT(*) FILTER (WHERE growing_season IS NULL) AS issue_count FROM crop_types
UNION ALL
SELECT 'crop_types' AS table_name, 'days_to_maturity' AS column_name, COUNT(*) FILTER (WHERE days_to_maturity IS NULL) AS issue_count FROM crop_types
UNION ALL
SELECT 'member_accounts' AS table_name, 'member_id' AS column_name, COUNT(*) FILTER (WHERE member_id IS NULL) AS issue_count FROM member_accounts
UNION ALL
SELECT 'member_accounts' AS table_name, 'member_number' AS column_name, COUNT(*) FILTER (WHERE member_number IS NULL) AS issue_count FROM member_accounts
UNION ALL
SELECT 'member_accounts' AS table_name, 'first_name' AS column_name, COUNT(*) FILTER (WHERE first_name IS NULL) AS issue_count FROM member_accounts
UNION ALL
SELECT 'member_accounts' AS table_name, 'last_name' AS column_name, COUNT(*) FILTER (WHERE last_name IS NULL) AS issue_count FROM member_accounts
UNION ALL
SELECT 'member_accounts' AS table_name, 'membership_date' AS column_name, COUNT(*) FILTER (WHERE membership_date IS NULL) AS issue_count FROM member_accounts
UNION ALL
SELECT 'farm_fields' AS table_name, 'field_id' AS column_name, COUNT(*) FILTER (WHERE field_id IS NULL) AS issue_count FROM farm_fields
UNION ALL
SELECT 'farm_fields' AS table_name, 'member_id' AS column_name, COUNT(*) FILTER (WHERE member_id IS NULL) AS issue_count FROM farm_fields
UNION ALL
SELECT 'farm_fields' AS table_name, 'field_name' AS column_name, COUNT(*) FILTER (WHERE field_name IS NULL) AS issue_count FROM farm_fields
UNION ALL
SELECT 'farm_fields' AS table_name, 'acreage' AS column_name, COUNT(*) FILTER (WHERE acreage IS NULL) AS issue_count FROM farm_fields
UNION ALL
SELECT 'harvests' AS table_name, 'harvest_id' AS column_name, COUNT(*) FILTER (WHERE harvest_id IS NULL) AS issue_count FROM harvests
UNION ALL
SELECT 'harvests' AS table_name, 'field_id' AS column_name, COUNT(*) FILTER (WHERE field_id IS NULL) AS issue_count FROM harvests
UNION ALL
SELECT 'harvests' AS table_name, 'crop_type_id' AS column_name, COUNT(*) FILTER (WHERE crop_type_id IS NULL) AS issue_count FROM harvests
UNION ALL
SELECT 'harvests' AS table_name, 'harvest_date' AS column_name, COUNT(*) FILTER (WHERE harvest_date IS NULL) AS issue_count FROM harvests
UNION ALL
SELECT 'harvests' AS table_name, 'quantity' AS column_name, COUNT(*) FILTER (WHERE quantity IS NULL) AS issue_count FROM harvests
UNION ALL
SELECT 'harvests' AS table_name, 'unit_type' AS column_name, COUNT(*) FILTER (WHERE unit_type IS NULL) AS issue_count FROM harvests
UNION ALL
SELECT 'commodity_prices' AS table_name, 'price_id' AS column_name, COUNT(*) FILTER (WHERE price_id IS NULL) AS issue_count FROM commodity_prices
UNION ALL
SELECT 'commodity_prices' AS table_name, 'crop_type_id' AS column_name, COUNT(*) FILTER (WHERE crop_type_id IS NULL) AS issue_count FROM commodity_prices
UNION ALL
SELECT 'commodity_prices' AS table_name, 'market_date' AS column_name, COUNT(*) FILTER (WHERE market_date IS NULL) AS issue_count FROM commodity_prices
UNION ALL
SELECT 'commodity_prices' AS table_name, 'price_per_bushel' AS column_name, COUNT(*) FILTER (WHERE price_per_bushel IS NULL) AS issue_count FROM commodity_prices
UNION ALL
SELECT 'fertilizer_stock' AS table_name, 'stock_id' AS column_name, COUNT(*) FILTER (WHERE stock_id IS NULL) AS issue_count FROM fertilizer_stock
UNION ALL
SELECT 'fertilizer_stock' AS table_name, 'product_name' AS column_name, COUNT(*) FILTER (WHERE product_name IS NULL) AS issue_count FROM fertilizer_stock
UNION ALL
SELECT 'fertilizer_stock' AS table_name, 'quantity_on_hand' AS column_name, COUNT(*) FILTER (WHERE quantity_on_hand IS NULL) AS issue_count FROM fertilizer_stock
UNION ALL
SELECT 'fertilizer_stock' AS table_name, 'unit' AS column_name, COUNT(*) FILTER (WHERE unit IS NULL) AS issue_count FROM fertilizer_stock
UNION ALL
SELECT 'fertilizer_stock' AS table_name, 'cost_per_unit' AS column_name, COUNT(*) FILTER (WHERE cost_per_unit IS NULL) AS issue_count FROM fertilizer_stock

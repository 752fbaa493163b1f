-- Values of unique columns held by more than one stored row.
SELECT 'crop_types' AS table_name, 'crop_type_id' AS column_name, CAST(crop_type_id AS VARCHAR) AS key_value, COUNT(*) AS row_count FROM crop_types WHERE crop_type_id IS NOT NULL GROUP BY crop_type_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'member_accounts' AS table_name, 'member_id' AS column_name, CAST(member_id AS VARCHAR) AS key_value, COUNT(*) AS row_count FROM member_accounts WHERE member_id IS NOT NULL GROUP BY member_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'member_accounts' AS table_name, 'member_number' AS column_name, CAST(member_number AS VARCHAR) AS key_value, COUNT(*) AS row_count FROM member_accounts WHERE member_number IS NOT NULL GROUP BY member_number HAVING COUNT(*) > 1
UNION ALL
SELECT 'farm_fields' AS table_name, 'field_id' AS column_name, CAST(field_id AS VARCHAR) AS key_value, COUNT(*) AS row_count FROM farm_fields WHERE field_id IS NOT NULL GROUP BY field_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'harvests' AS table_name, 'harvest_id' AS column_name, CAST(harvest_id AS VARCHAR) AS key_value, COUNT(*) AS row_count FROM harvests WHERE harvest_id IS NOT NULL GROUP BY harvest_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'commodity_prices' AS table_name, 'price_id' AS column_name, CAST(price_id AS VARCHAR) AS key_value, COUNT(*) AS row_count FROM commodity_prices WHERE price_id IS NOT NULL GROUP BY price_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'fertilizer_stock' AS table_name, 'stock_id' AS column_name, CAST(stock_id AS VARCHAR) AS key_value, COUNT(*) AS row_count FROM fertilizer_stock WHERE stock_id IS NOT NULL GROUP BY stock_id HAVING COUNT(*) > 1

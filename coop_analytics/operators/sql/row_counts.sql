-- Stored row count of each domain table.
SELECT 'crop_types' AS table_name, COUNT(*) AS row_count FROM crop_types
UNION ALL SELECT 'member_accounts', COUNT(*) FROM member_accounts
UNION ALL SELECT 'farm_fields', COUNT(*) FROM farm_fields
UNION ALL SELECT 'harvests', COUNT(*) FROM harvests
UNION ALL SELECT 'commodity_prices', COUNT(*) FROM commodity_prices
UNION ALL SELECT 'fertilizer_stock', COUNT(*) FROM fertilizer_stock

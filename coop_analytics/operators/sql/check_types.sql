-- Counts of strings longer than their declared length.
SELECT 'crop_types' AS table_name, 'name' AS column_name, 100 AS max_length, COUNT(*) FILTER (WHERE length(name) > 100) AS issue_count FROM crop_types
UNION ALL
SELECT 'crop_types' AS table_name, 'growing_season' AS column_name, 50 AS max_length, COUNT(*) FILTER (WHERE length(growing_season) > 50) AS issue_count FROM crop_types
UNION ALL
SELECT 'crop_types' AS table_name, 'water_requirement' AS column_name, 20 AS max_length, COUNT(*) FILTER (WHERE length(water_requirement) > 20) AS issue_count FROM crop_types
UNION ALL
SELECT 'member_accounts' AS table_name, 'member_number' AS column_name, 20 AS max_length, COUNT(*) FILTER (WHERE length(member_number) > 20) AS issue_count FROM member_accounts
UNION ALL
SELECT 'member_accounts' AS table_name, 'first_name' AS column_name, 50 AS max_length, COUNT(*) FILTER (WHERE length(first_name) > 50) AS issue_count FROM member_accounts
UNION ALL
SELECT 'member_accounts' AS table_name, 'last_name' AS column_name, 50 AS max_length, COUNT(*) FILTER (WHERE length(last_name) > 50) AS issue_count FROM member_accounts
UNION ALL
SELECT 'member_accounts' AS table_name, 'email' AS column_name, 100 AS max_length, COUNT(*) FILTER (WHERE length(email) > 100) AS issue_count FROM member_accounts
UNION ALL
SELECT 'member_accounts' AS table_name, 'phone_number' AS column_name, 20 AS max_length, COUNT(*) FILTER (WHERE length(phone_number) > 20) AS issue_count FROM member_accounts
UNION ALL
SELECT 'member_accounts' AS table_name, 'address' AS column_name, 200 AS max_length, COUNT(*) FILTER (WHERE length(address) > 200) AS issue_count FROM member_accounts
UNION ALL
SELECT 'member_accounts' AS table_name, 'city' AS column_name, 50 AS max_length, COUNT(*) FILTER (WHERE length(city) > 50) AS issue_count FROM member_accounts
UNION ALL
SELECT 'member_accounts' AS table_name, 'state' AS column_name, 2 AS max_length, COUNT(*) FILTER (WHERE length(state) > 2) AS issue_count FROM member_accounts
UNION ALL
SELECT 'member_accounts' AS table_name, 'zip_code' AS column_name, 10 AS max_length, COUNT(*) FILTER (WHERE length(zip_code) > 10) AS issue_count FROM member_accounts
UNION ALL
SELECT 'member_accounts' AS table_name, 'status' AS column_name, 20 AS max_length, COUNT(*) FILTER (WHERE length(status) > 20) AS issue_count FROM member_accounts
UNION ALL
SELECT 'farm_fields' AS table_name, 'field_name' AS column_name, 100 AS max_length, COUNT(*) FILTER (WHERE length(field_name) > 100) AS issue_count FROM farm_fields
UNION ALL
SELECT 'farm_fields' AS table_name, 'soil_type' AS column_name, 50 AS max_length, COUNT(*) FILTER (WHERE length(soil_type) > 50) AS issue_count FROM farm_fields
UNION ALL
SELECT 'farm_fields' AS table_name, 'irrigation_type' AS column_name, 50 AS max_length, COUNT(*) FILTER (WHERE length(irrigation_type) > 50) AS issue_count FROM farm_fields
UNION ALL
SELECT 'harvests' AS table_name, 'unit_type' AS column_name, 20 AS max_length, COUNT(*) FILTER (WHERE length(unit_type) > 20) AS issue_count FROM harvests
UNION ALL
SELECT 'harvests' AS table_name, 'grade_code' AS column_name, 10 AS max_length, COUNT(*) FILTER (WHERE length(grade_code) > 10) AS issue_count FROM harvests
UNION ALL
SELECT 'commodity_prices' AS table_name, 'market_name' AS column_name, 100 AS max_length, COUNT(*) FILTER (WHERE length(market_name) > 100) AS issue_count FROM commodity_prices
UNION ALL
SELECT 'fertilizer_stock' AS table_name, 'product_name' AS column_name, 100 AS max_length, COUNT(*) FILTER (WHERE length(product_name) > 100) AS issue_count FROM fertilizer_stock
UNION ALL
SELECT 'fertilizer_stock' AS table_name, 'manufacturer_name' AS column_name, 100 AS max_length, COUNT(*) FILTER (WHERE length(manufacturer_name) > 100) AS issue_count FROM fertilizer_stock
UNION ALL
SELECT 'fertilizer_stock' AS table_name, 'unit' AS column_name, 20 AS max_length, COUNT(*) FILTER (WHERE length(unit) > 20) AS issue_count FROM fertilizer_stock

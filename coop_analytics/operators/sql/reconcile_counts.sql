-- Row counts of the legacy export and the target tables side by side.
WITH src AS (SELECT 'harvests' AS table_name, COUNT(*) AS n FROM legacy_harvests),
tgt AS (
    SELECT 'crop_types' AS table_name, COUNT(*) AS n FROM crop_types
    UNION ALL SELECT 'member_accounts', COUNT(*) FROM member_accounts
    UNION ALL SELECT 'farm_fields', COUNT(*) FROM farm_fields
    UNION ALL SELECT 'harvests', COUNT(*) FROM harvests
    UNION ALL SELECT 'commodity_prices', COUNT(*) FROM commodity_prices
    UNION ALL SELECT 'fertilizer_stock', COUNT(*) FROM fertilizer_stock
)
SELECT COALESCE(s.table_name, t.table_name) AS table_name, s.n AS source_rows, t.n AS target_rows,
       CASE WHEN s.n IS NULL THEN 'missing_in_source' WHEN t.n IS NULL THEN 'missing_in_target'
            WHEN s.n = t.n THEN 'match' ELSE 'mismatch' END AS status
FROM src s FULL OUTER JOIN tgt t ON s.table_name = t.table_name

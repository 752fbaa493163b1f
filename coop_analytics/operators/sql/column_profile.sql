-- Declared types of the harvest columns beside null counts and longest strings.
SELECT * FROM (VALUES
    (1, 'harvest_id', 'bigint', NULL, NULL, NULL, (SELECT COUNT(*) FILTER (WHERE harvest_id IS NULL) FROM harvests), NULL),
    (2, 'field_id', 'bigint', NULL, NULL, NULL, (SELECT COUNT(*) FILTER (WHERE field_id IS NULL) FROM harvests), NULL),
    (3, 'crop_type_id', 'bigint', NULL, NULL, NULL, (SELECT COUNT(*) FILTER (WHERE crop_type_id IS NULL) FROM harvests), NULL),
    (4, 'harvest_date', 'date', NULL, NULL, NULL, (SELECT COUNT(*) FILTER (WHERE harvest_date IS NULL) FROM harvests), NULL),
    (5, 'quantity', 'decimal', NULL, 12, 2, (SELECT COUNT(*) FILTER (WHERE quantity IS NULL) FROM harvests), NULL),
    (6, 'unit_type', 'string', 20, NULL, NULL, (SELECT COUNT(*) FILTER (WHERE unit_type IS NULL) FROM harvests),
        (SELECT MAX(length(unit_type)) FROM harvests)),
    (7, 'yield_bushels', 'decimal', NULL, 12, 2, (SELECT COUNT(*) FILTER (WHERE yield_bushels IS NULL) FROM harvests), NULL),
    (8, 'moisture_content', 'decimal', NULL, 5, 2, (SELECT COUNT(*) FILTER (WHERE moisture_content IS NULL) FROM harvests), NULL),
    (9, 'grade_code', 'string', 10, NULL, NULL, (SELECT COUNT(*) FILTER (WHERE grade_code IS NULL) FROM harvests),
        (SELECT MAX(length(grade_code)) FROM harvests)),
    (10, 'created_date', 'timestamp_ntz', NULL, NULL, NULL, (SELECT COUNT(*) FILTER (WHERE created_date IS NULL) FROM harvests), NULL)
) AS v(ordinal_position, column_name, data_type, character_maximum_length, numeric_precision, numeric_scale,
       null_count, observed_max_length)

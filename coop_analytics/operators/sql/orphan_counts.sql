-- Fields without a member and harvest rows without a field.
SELECT 'Orphaned fields (no member)' AS check_name,
       (SELECT COUNT(*) FROM farm_fields f WHERE NOT EXISTS (
            SELECT 1 FROM member_accounts m WHERE m.member_id = f.member_id)) AS issue_count
UNION ALL
SELECT 'Orphaned harvests (no field)',
       (SELECT COUNT(*) FROM harvests h WHERE NOT EXISTS (
            SELECT 1 FROM farm_fields f WHERE f.field_id = h.field_id))

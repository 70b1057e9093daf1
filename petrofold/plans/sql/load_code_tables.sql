-- Both code tables, unchanged.
SELECT 'status_codes' AS code_table, status_code AS code, status_desc AS description FROM status_codes
UNION ALL SELECT 'type_codes', type_code, type_desc FROM type_codes

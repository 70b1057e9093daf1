-- Dimension codes missing from the code tables.
SELECT 'well_status_code' AS column_name, api_well_number, well_status_code AS code FROM build_dim_well
WHERE well_status_code IS NOT NULL AND well_status_code NOT IN (SELECT status_code FROM status_codes)
UNION ALL
SELECT 'well_type_code', api_well_number, well_type_code FROM build_dim_well
WHERE well_type_code IS NOT NULL AND well_type_code NOT IN (SELECT type_code FROM type_codes)

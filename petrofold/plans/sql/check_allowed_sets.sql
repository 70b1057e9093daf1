-- Cleaned code values outside the contract's allowed sets.
WITH sets AS (SELECT column_name, allowed_values FROM ingest_contract WHERE allowed_values IS NOT NULL),
vals AS (
  SELECT 'well_status_code' AS column_name, well_status_code AS value FROM _clean_rows
  UNION ALL SELECT 'well_type_code', well_type_code FROM _clean_rows
)
SELECT v.column_name, v.value, CAST(count(*) AS BIGINT) AS rows
FROM vals v JOIN sets s ON s.column_name = v.column_name
WHERE v.value IS NOT NULL AND NOT list_contains(s.allowed_values, v.value)
GROUP BY 1, 2

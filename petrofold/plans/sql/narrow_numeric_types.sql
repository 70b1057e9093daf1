-- Whole-number test per numeric column.
WITH v AS (
  SELECT 'months_in_production' AS column_name, months_in_production AS x FROM _clean_rows
  UNION ALL SELECT 'gas_produced_mcf', gas_produced_mcf FROM _clean_rows
  UNION ALL SELECT 'water_produced_bbl', water_produced_bbl FROM _clean_rows
  UNION ALL SELECT 'oil_produced_bbl', oil_produced_bbl FROM _clean_rows
  UNION ALL SELECT 'reporting_year', reporting_year FROM _clean_rows
)
SELECT column_name, CAST(count(x) AS BIGINT) AS non_null, coalesce(bool_and(x = floor(x)), true) AS whole_only,
  CASE WHEN coalesce(bool_and(x = floor(x)), true) THEN 'bigint' ELSE 'double' END AS chosen_type
FROM v GROUP BY column_name

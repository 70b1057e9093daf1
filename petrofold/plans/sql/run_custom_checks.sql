-- The declared tests by number, and the project's own rules by name.
WITH own(check_name, relation, severity, failures) AS (
  SELECT 'fact_key', 'build_fct_annual_production', 'error', (SELECT count(*) FROM (SELECT well_sk, year_sk FROM build_fct_annual_production GROUP BY ALL HAVING count(*) > 1))
  UNION ALL SELECT 'fact_values', 'build_fct_annual_production', 'error', (SELECT count(*) FROM build_fct_annual_production
    WHERE well_sk IS NULL OR year_sk IS NULL OR reporting_year IS NULL OR oil_produced_bbl < 0 OR gas_produced_mcf < 0
      OR water_produced_bbl < 0 OR months_in_production < 0 OR months_in_production > 12)
  UNION ALL SELECT 'fact_parents', 'build_fct_annual_production', 'error', (SELECT count(*) FROM build_fct_annual_production f
    WHERE NOT EXISTS (FROM build_dim_well d WHERE d.well_sk = f.well_sk) OR NOT EXISTS (FROM build_dim_year y WHERE y.year_sk = f.year_sk))
  UNION ALL SELECT 'totals_kept', 'build_fct_annual_production', 'error', (SELECT count(*) FROM reconcile_layer_totals WHERE NOT balanced)
  UNION ALL SELECT 'number_parts', 'annual_production', 'warn', (SELECT count(*) FROM _accepted_rows
    WHERE api_well_number[6:10] <> api_hole_number OR api_well_number[11:12] <> sidetrack_code OR api_well_number[13:14] <> completion_code)
  UNION ALL SELECT 'volume_without_months', 'dedup_well_years', 'warn', (SELECT count(*) FROM dedup_well_years
    WHERE months_in_production = 0 AND (oil_produced_bbl > 0 OR gas_produced_mcf > 0))
  UNION ALL SELECT 'plugged_producing', 'dedup_well_years', 'warn', (SELECT count(*) FROM plugged_then_producing)
)
SELECT CAST(check_id AS VARCHAR) AS check_name, relation, severity, failures, status FROM run_check_suite
UNION ALL
SELECT check_name, relation, severity, CAST(failures AS BIGINT),
  CASE WHEN failures = 0 THEN 'pass' WHEN severity = 'error' THEN 'fail' ELSE 'warn' END
FROM own

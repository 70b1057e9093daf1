-- Row counts of the published relations and how many error-severity checks fail on each.
SELECT c.relation, c.row_count, (SELECT count(*) FROM run_check_suite r WHERE r.relation = c.relation AND r.status = 'fail') AS failed_checks
FROM (
SELECT 'stage_filings' AS relation, CAST(count(*) AS BIGINT) AS row_count FROM stage_filings
UNION ALL SELECT 'dedup_well_years', count(*) FROM dedup_well_years
UNION ALL SELECT 'status_codes', count(*) FROM status_codes
UNION ALL SELECT 'type_codes', count(*) FROM type_codes
UNION ALL SELECT 'build_dim_well', count(*) FROM build_dim_well
UNION ALL SELECT 'build_dim_year', count(*) FROM build_dim_year
UNION ALL SELECT 'build_fct_annual_production', count(*) FROM build_fct_annual_production
) c

-- The declared data tests over the built relations, evaluated as of today.
WITH vals AS (
  SELECT 'stage_filings' AS relation, 'api_well_number' AS column_name, CAST(NULL AS DOUBLE) AS x, api_well_number AS t FROM stage_filings
  UNION ALL
  SELECT 'stage_filings' AS relation, 'reporting_year' AS column_name, CAST(reporting_year AS DOUBLE) AS x, CAST(reporting_year AS VARCHAR) AS t FROM stage_filings
  UNION ALL
  SELECT 'stage_filings' AS relation, 'months_in_production' AS column_name, CAST(months_in_production AS DOUBLE) AS x, CAST(months_in_production AS VARCHAR) AS t FROM stage_filings
  UNION ALL
  SELECT 'stage_filings' AS relation, 'gas_produced_mcf' AS column_name, CAST(gas_produced_mcf AS DOUBLE) AS x, CAST(gas_produced_mcf AS VARCHAR) AS t FROM stage_filings
  UNION ALL
  SELECT 'stage_filings' AS relation, 'water_produced_bbl' AS column_name, CAST(water_produced_bbl AS DOUBLE) AS x, CAST(water_produced_bbl AS VARCHAR) AS t FROM stage_filings
  UNION ALL
  SELECT 'stage_filings' AS relation, 'oil_produced_bbl' AS column_name, CAST(oil_produced_bbl AS DOUBLE) AS x, CAST(oil_produced_bbl AS VARCHAR) AS t FROM stage_filings
  UNION ALL
  SELECT 'stage_filings' AS relation, 'well_status_code' AS column_name, CAST(NULL AS DOUBLE) AS x, well_status_code AS t FROM stage_filings
  UNION ALL
  SELECT 'stage_filings' AS relation, 'well_type_code' AS column_name, CAST(NULL AS DOUBLE) AS x, well_type_code AS t FROM stage_filings
  UNION ALL
  SELECT 'dedup_well_years' AS relation, 'api_well_number' AS column_name, CAST(NULL AS DOUBLE) AS x, api_well_number AS t FROM dedup_well_years
  UNION ALL
  SELECT 'dedup_well_years' AS relation, 'reporting_year' AS column_name, CAST(reporting_year AS DOUBLE) AS x, CAST(reporting_year AS VARCHAR) AS t FROM dedup_well_years
  UNION ALL
  SELECT 'dedup_well_years' AS relation, 'months_in_production' AS column_name, CAST(months_in_production AS DOUBLE) AS x, CAST(months_in_production AS VARCHAR) AS t FROM dedup_well_years
  UNION ALL
  SELECT 'dedup_well_years' AS relation, 'gas_produced_mcf' AS column_name, CAST(gas_produced_mcf AS DOUBLE) AS x, CAST(gas_produced_mcf AS VARCHAR) AS t FROM dedup_well_years
  UNION ALL
  SELECT 'dedup_well_years' AS relation, 'water_produced_bbl' AS column_name, CAST(water_produced_bbl AS DOUBLE) AS x, CAST(water_produced_bbl AS VARCHAR) AS t FROM dedup_well_years
  UNION ALL
  SELECT 'dedup_well_years' AS relation, 'oil_produced_bbl' AS column_name, CAST(oil_produced_bbl AS DOUBLE) AS x, CAST(oil_produced_bbl AS VARCHAR) AS t FROM dedup_well_years
  UNION ALL
  SELECT 'dedup_well_years' AS relation, 'api_well_number,reporting_year' AS column_name, CAST(NULL AS DOUBLE) AS x, coalesce(api_well_number, '<null>') || '|' || coalesce(CAST(reporting_year AS VARCHAR), '<null>') AS t FROM dedup_well_years
  UNION ALL
  SELECT 'build_dim_year' AS relation, 'year_sk' AS column_name, CAST(year_sk AS DOUBLE) AS x, CAST(year_sk AS VARCHAR) AS t FROM build_dim_year
  UNION ALL
  SELECT 'build_dim_year' AS relation, 'year' AS column_name, CAST(year AS DOUBLE) AS x, CAST(year AS VARCHAR) AS t FROM build_dim_year
  UNION ALL
  SELECT 'build_dim_year' AS relation, 'decade_start' AS column_name, CAST(decade_start AS DOUBLE) AS x, CAST(decade_start AS VARCHAR) AS t FROM build_dim_year
  UNION ALL
  SELECT 'build_dim_well' AS relation, 'well_sk' AS column_name, CAST(NULL AS DOUBLE) AS x, well_sk AS t FROM build_dim_well
  UNION ALL
  SELECT 'build_dim_well' AS relation, 'api_well_number' AS column_name, CAST(NULL AS DOUBLE) AS x, api_well_number AS t FROM build_dim_well
  UNION ALL
  SELECT 'build_dim_well' AS relation, 'first_year' AS column_name, CAST(first_year AS DOUBLE) AS x, CAST(first_year AS VARCHAR) AS t FROM build_dim_well
  UNION ALL
  SELECT 'build_dim_well' AS relation, 'last_year' AS column_name, CAST(last_year AS DOUBLE) AS x, CAST(last_year AS VARCHAR) AS t FROM build_dim_well
  UNION ALL
  SELECT 'build_dim_well' AS relation, 'lifetime_oil_bbl' AS column_name, CAST(lifetime_oil_bbl AS DOUBLE) AS x, CAST(lifetime_oil_bbl AS VARCHAR) AS t FROM build_dim_well
  UNION ALL
  SELECT 'build_dim_well' AS relation, 'lifetime_gas_mcf' AS column_name, CAST(lifetime_gas_mcf AS DOUBLE) AS x, CAST(lifetime_gas_mcf AS VARCHAR) AS t FROM build_dim_well
  UNION ALL
  SELECT 'build_dim_well' AS relation, 'lifetime_water_bbl' AS column_name, CAST(lifetime_water_bbl AS DOUBLE) AS x, CAST(lifetime_water_bbl AS VARCHAR) AS t FROM build_dim_well
  UNION ALL
  SELECT 'build_dim_well' AS relation, 'well_status_code' AS column_name, CAST(NULL AS DOUBLE) AS x, well_status_code AS t FROM build_dim_well
  UNION ALL
  SELECT 'build_dim_well' AS relation, 'well_type_code' AS column_name, CAST(NULL AS DOUBLE) AS x, well_type_code AS t FROM build_dim_well
),
parents AS (
  SELECT 'status_codes' AS parent_relation, 'status_code' AS parent_column, status_code AS code FROM status_codes
  UNION ALL SELECT 'type_codes', 'type_code', type_code FROM type_codes
),
cells AS (
  SELECT s.check_id, s.check_type, s.min_value, s.max_value, s.max_prop, s.accepted, s.parent_relation, s.parent_column, v.x, v.t
  FROM check_suite s JOIN vals v ON v.relation = s.relation AND v.column_name = s.column_name
),
dups AS (
  SELECT check_id, count(*) AS k FROM (
    SELECT check_id, t FROM cells WHERE check_type = 'unique' AND t IS NOT NULL GROUP BY check_id, t HAVING count(*) > 1
    UNION ALL
    SELECT check_id, t FROM cells WHERE check_type = 'unique_key' GROUP BY check_id, t HAVING count(*) > 1
  ) GROUP BY check_id
),
orphans AS (
  SELECT c.check_id, count(*) AS k FROM cells c
  WHERE c.check_type = 'relationship' AND c.t IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM parents p WHERE p.parent_relation = c.parent_relation AND p.parent_column = c.parent_column AND p.code = c.t)
  GROUP BY c.check_id
),
per AS (
  SELECT check_id,
    CASE any_value(check_type)
      WHEN 'not_null' THEN count(*) FILTER (WHERE t IS NULL)
      WHEN 'not_future_year' THEN count(*) FILTER (WHERE x > year(current_date))
      WHEN 'between' THEN count(*) FILTER (WHERE x < min_value OR x > max_value)
      WHEN 'non_negative' THEN count(*) FILTER (WHERE x < 0)
      WHEN 'max_null_proportion' THEN CASE WHEN count(*) > 0 AND count(*) FILTER (WHERE t IS NULL) / count(*) > any_value(max_prop) THEN 1 ELSE 0 END
      WHEN 'accepted_values' THEN count(DISTINCT t) FILTER (WHERE t IS NOT NULL AND NOT list_contains(accepted, t))
    END AS failures
  FROM cells GROUP BY check_id
)
SELECT s.check_id, s.relation, s.column_name, s.check_type, s.severity,
  CAST(coalesce(CASE WHEN s.check_type IN ('unique', 'unique_key') THEN d.k WHEN s.check_type = 'relationship' THEN o.k ELSE p.failures END, 0) AS BIGINT) AS failures,
  CASE WHEN coalesce(CASE WHEN s.check_type IN ('unique', 'unique_key') THEN d.k WHEN s.check_type = 'relationship' THEN o.k ELSE p.failures END, 0) = 0 THEN 'pass'
       WHEN s.severity = 'error' THEN 'fail' ELSE 'warn' END AS status
FROM check_suite s
LEFT JOIN per p ON p.check_id = s.check_id
LEFT JOIN dups d ON d.check_id = s.check_id
LEFT JOIN orphans o ON o.check_id = s.check_id

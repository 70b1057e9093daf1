-- NULL share per well-year column.
SELECT column_name, null_ratio FROM (
  UNPIVOT (
    SELECT
      coalesce(avg(CASE WHEN api_well_number IS NULL THEN 1.0 ELSE 0.0 END), 0.0) AS api_well_number,
      coalesce(avg(CASE WHEN reporting_year IS NULL THEN 1.0 ELSE 0.0 END), 0.0) AS reporting_year,
      coalesce(avg(CASE WHEN months_in_production IS NULL THEN 1.0 ELSE 0.0 END), 0.0) AS months_in_production,
      coalesce(avg(CASE WHEN oil_produced_bbl IS NULL THEN 1.0 ELSE 0.0 END), 0.0) AS oil_produced_bbl,
      coalesce(avg(CASE WHEN gas_produced_mcf IS NULL THEN 1.0 ELSE 0.0 END), 0.0) AS gas_produced_mcf,
      coalesce(avg(CASE WHEN water_produced_bbl IS NULL THEN 1.0 ELSE 0.0 END), 0.0) AS water_produced_bbl,
      coalesce(avg(CASE WHEN well_status_code IS NULL THEN 1.0 ELSE 0.0 END), 0.0) AS well_status_code,
      coalesce(avg(CASE WHEN well_type_code IS NULL THEN 1.0 ELSE 0.0 END), 0.0) AS well_type_code,
      coalesce(avg(CASE WHEN company_name IS NULL THEN 1.0 ELSE 0.0 END), 0.0) AS company_name,
      coalesce(avg(CASE WHEN county IS NULL THEN 1.0 ELSE 0.0 END), 0.0) AS county,
      coalesce(avg(CASE WHEN town IS NULL THEN 1.0 ELSE 0.0 END), 0.0) AS town,
      coalesce(avg(CASE WHEN production_field IS NULL THEN 1.0 ELSE 0.0 END), 0.0) AS production_field,
      coalesce(avg(CASE WHEN producing_formation IS NULL THEN 1.0 ELSE 0.0 END), 0.0) AS producing_formation,
      coalesce(avg(CASE WHEN well_name IS NULL THEN 1.0 ELSE 0.0 END), 0.0) AS well_name,
      coalesce(avg(CASE WHEN new_georeferenced_column IS NULL THEN 1.0 ELSE 0.0 END), 0.0) AS new_georeferenced_column,
      coalesce(avg(CASE WHEN records_aggregated IS NULL THEN 1.0 ELSE 0.0 END), 0.0) AS records_aggregated
    FROM dedup_well_years
  ) ON COLUMNS(*) INTO NAME column_name VALUE null_ratio
)

-- One row per well and year: summed volumes, and the attributes of the report with most months,
-- then most volume, then fewest gaps. A struct compares field by field, with NULL before all values.
WITH ranked AS (
  SELECT *, api_well_number IS NOT NULL AND reporting_year IS NOT NULL AS keyed,
    struct(months_in_production IS NULL, -months_in_production,
      -(ifnull(oil_produced_bbl, 0) + ifnull(gas_produced_mcf, 0) + ifnull(water_produced_bbl, 0)),
      well_name IS NULL, company_name IS NULL, production_field IS NULL, producing_formation IS NULL,
      well_status_code IS NULL, well_status_code, well_type_code IS NULL, well_type_code, company_name,
      county IS NULL, county, town IS NULL, town, production_field, producing_formation, well_name,
      new_georeferenced_column IS NULL, new_georeferenced_column) AS place
  FROM STAGING.stage_filings
), merged AS (
  SELECT api_well_number, reporting_year, max(ifnull(months_in_production, 0)) AS months,
    sum(ifnull(oil_produced_bbl, 0)) AS oil, sum(ifnull(gas_produced_mcf, 0)) AS gas, sum(ifnull(water_produced_bbl, 0)) AS water,
    min_by(struct(well_status_code, well_type_code, company_name, county, town, production_field,
      producing_formation, well_name, new_georeferenced_column), place) FILTER (WHERE keyed) AS best,
    count(*) AS reports
  FROM ranked GROUP BY api_well_number, reporting_year
)
SELECT api_well_number, reporting_year, CAST(least(12, months) AS BIGINT) AS months_in_production,
  oil AS oil_produced_bbl, gas AS gas_produced_mcf, water AS water_produced_bbl, best.*, reports AS records_aggregated
FROM merged

-- Well-years in one aggregate: the best row's attributes are picked by an ordered first().
WITH groups AS (
  SELECT api_well_number, reporting_year, count(*) AS n, max(months_in_production) AS most_months,
    sum(oil_produced_bbl) AS oil, sum(gas_produced_mcf) AS gas, sum(water_produced_bbl) AS water,
    first(struct_pack(well_status_code, well_type_code, company_name, county, town,
        production_field, producing_formation, well_name, new_georeferenced_column)
      ORDER BY months_in_production DESC NULLS LAST,
        ifnull(oil_produced_bbl, 0) + ifnull(gas_produced_mcf, 0) + ifnull(water_produced_bbl, 0) DESC,
        well_name IS NULL, company_name IS NULL, production_field IS NULL, producing_formation IS NULL,
        well_status_code NULLS LAST, well_type_code NULLS LAST, company_name NULLS LAST, county NULLS LAST, town NULLS LAST,
        production_field NULLS LAST, producing_formation NULLS LAST, well_name NULLS LAST, new_georeferenced_column NULLS LAST
    ) FILTER (api_well_number IS NOT NULL AND reporting_year IS NOT NULL) AS best
  FROM stage_filings GROUP BY ALL
)
SELECT api_well_number, reporting_year, CAST(greatest(0, least(12, ifnull(most_months, 0))) AS BIGINT) AS months_in_production,
  ifnull(oil, 0) AS oil_produced_bbl, ifnull(gas, 0) AS gas_produced_mcf, ifnull(water, 0) AS water_produced_bbl,
  best.well_status_code, best.well_type_code, best.company_name, best.county, best.town,
  best.production_field, best.producing_formation, best.well_name, best.new_georeferenced_column,
  CAST(n AS BIGINT) AS records_aggregated
FROM groups

-- Each attribute's value in the well's latest year where it is present.
SELECT api_well_number, max(reporting_year) AS last_year,
  arg_max(well_status_code, reporting_year) FILTER (WHERE well_status_code IS NOT NULL) AS well_status_code,
  arg_max(well_type_code, reporting_year) FILTER (WHERE well_type_code IS NOT NULL) AS well_type_code,
  arg_max(company_name, reporting_year) FILTER (WHERE company_name IS NOT NULL) AS company_name,
  arg_max(county, reporting_year) FILTER (WHERE county IS NOT NULL) AS county,
  arg_max(town, reporting_year) FILTER (WHERE town IS NOT NULL) AS town,
  arg_max(production_field, reporting_year) FILTER (WHERE production_field IS NOT NULL) AS production_field,
  arg_max(producing_formation, reporting_year) FILTER (WHERE producing_formation IS NOT NULL) AS producing_formation,
  arg_max(well_name, reporting_year) FILTER (WHERE well_name IS NOT NULL) AS well_name,
  arg_max(new_georeferenced_column, reporting_year) FILTER (WHERE new_georeferenced_column IS NOT NULL) AS new_georeferenced_column
FROM _well_years GROUP BY api_well_number

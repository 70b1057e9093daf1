-- Every delivered report row with its values cleaned.
SELECT source_file, line_no, api_well_number, county, company_name, api_hole_number, sidetrack_code,
  completion_code, well_type_code, production_field, well_status_code, well_name, town,
  producing_formation, months_in_production, gas_produced_mcf, water_produced_bbl, oil_produced_bbl,
  reporting_year, new_georeferenced_column
FROM _clean_rows

-- Per well-year and attribute, the first non-null value in representative order.
SELECT api_well_number, reporting_year,
  first(well_status_code ORDER BY months_in_production DESC NULLS LAST, coalesce(oil_produced_bbl, 0) + coalesce(gas_produced_mcf, 0) + coalesce(water_produced_bbl, 0) DESC, well_name IS NULL, company_name IS NULL, production_field IS NULL, producing_formation IS NULL, well_status_code ASC NULLS LAST, well_type_code ASC NULLS LAST, company_name ASC NULLS LAST, county ASC NULLS LAST, town ASC NULLS LAST, production_field ASC NULLS LAST, producing_formation ASC NULLS LAST, well_name ASC NULLS LAST, new_georeferenced_column ASC NULLS LAST) FILTER (WHERE well_status_code IS NOT NULL) AS well_status_code,
  first(well_type_code ORDER BY months_in_production DESC NULLS LAST, coalesce(oil_produced_bbl, 0) + coalesce(gas_produced_mcf, 0) + coalesce(water_produced_bbl, 0) DESC, well_name IS NULL, company_name IS NULL, production_field IS NULL, producing_formation IS NULL, well_status_code ASC NULLS LAST, well_type_code ASC NULLS LAST, company_name ASC NULLS LAST, county ASC NULLS LAST, town ASC NULLS LAST, production_field ASC NULLS LAST, producing_formation ASC NULLS LAST, well_name ASC NULLS LAST, new_georeferenced_column ASC NULLS LAST) FILTER (WHERE well_type_code IS NOT NULL) AS well_type_code,
  first(company_name ORDER BY months_in_production DESC NULLS LAST, coalesce(oil_produced_bbl, 0) + coalesce(gas_produced_mcf, 0) + coalesce(water_produced_bbl, 0) DESC, well_name IS NULL, company_name IS NULL, production_field IS NULL, producing_formation IS NULL, well_status_code ASC NULLS LAST, well_type_code ASC NULLS LAST, company_name ASC NULLS LAST, county ASC NULLS LAST, town ASC NULLS LAST, production_field ASC NULLS LAST, producing_formation ASC NULLS LAST, well_name ASC NULLS LAST, new_georeferenced_column ASC NULLS LAST) FILTER (WHERE company_name IS NOT NULL) AS company_name,
  first(county ORDER BY months_in_production DESC NULLS LAST, coalesce(oil_produced_bbl, 0) + coalesce(gas_produced_mcf, 0) + coalesce(water_produced_bbl, 0) DESC, well_name IS NULL, company_name IS NULL, production_field IS NULL, producing_formation IS NULL, well_status_code ASC NULLS LAST, well_type_code ASC NULLS LAST, company_name ASC NULLS LAST, county ASC NULLS LAST, town ASC NULLS LAST, production_field ASC NULLS LAST, producing_formation ASC NULLS LAST, well_name ASC NULLS LAST, new_georeferenced_column ASC NULLS LAST) FILTER (WHERE county IS NOT NULL) AS county,
  first(town ORDER BY months_in_production DESC NULLS LAST, coalesce(oil_produced_bbl, 0) + coalesce(gas_produced_mcf, 0) + coalesce(water_produced_bbl, 0) DESC, well_name IS NULL, company_name IS NULL, production_field IS NULL, producing_formation IS NULL, well_status_code ASC NULLS LAST, well_type_code ASC NULLS LAST, company_name ASC NULLS LAST, county ASC NULLS LAST, town ASC NULLS LAST, production_field ASC NULLS LAST, producing_formation ASC NULLS LAST, well_name ASC NULLS LAST, new_georeferenced_column ASC NULLS LAST) FILTER (WHERE town IS NOT NULL) AS town,
  first(production_field ORDER BY months_in_production DESC NULLS LAST, coalesce(oil_produced_bbl, 0) + coalesce(gas_produced_mcf, 0) + coalesce(water_produced_bbl, 0) DESC, well_name IS NULL, company_name IS NULL, production_field IS NULL, producing_formation IS NULL, well_status_code ASC NULLS LAST, well_type_code ASC NULLS LAST, company_name ASC NULLS LAST, county ASC NULLS LAST, town ASC NULLS LAST, production_field ASC NULLS LAST, producing_formation ASC NULLS LAST, well_name ASC NULLS LAST, new_georeferenced_column ASC NULLS LAST) FILTER (WHERE production_field IS NOT NULL) AS production_field,
  first(producing_formation ORDER BY months_in_production DESC NULLS LAST, coalesce(oil_produced_bbl, 0) + coalesce(gas_produced_mcf, 0) + coalesce(water_produced_bbl, 0) DESC, well_name IS NULL, company_name IS NULL, production_field IS NULL, producing_formation IS NULL, well_status_code ASC NULLS LAST, well_type_code ASC NULLS LAST, company_name ASC NULLS LAST, county ASC NULLS LAST, town ASC NULLS LAST, production_field ASC NULLS LAST, producing_formation ASC NULLS LAST, well_name ASC NULLS LAST, new_georeferenced_column ASC NULLS LAST) FILTER (WHERE producing_formation IS NOT NULL) AS producing_formation,
  first(well_name ORDER BY months_in_production DESC NULLS LAST, coalesce(oil_produced_bbl, 0) + coalesce(gas_produced_mcf, 0) + coalesce(water_produced_bbl, 0) DESC, well_name IS NULL, company_name IS NULL, production_field IS NULL, producing_formation IS NULL, well_status_code ASC NULLS LAST, well_type_code ASC NULLS LAST, company_name ASC NULLS LAST, county ASC NULLS LAST, town ASC NULLS LAST, production_field ASC NULLS LAST, producing_formation ASC NULLS LAST, well_name ASC NULLS LAST, new_georeferenced_column ASC NULLS LAST) FILTER (WHERE well_name IS NOT NULL) AS well_name,
  first(new_georeferenced_column ORDER BY months_in_production DESC NULLS LAST, coalesce(oil_produced_bbl, 0) + coalesce(gas_produced_mcf, 0) + coalesce(water_produced_bbl, 0) DESC, well_name IS NULL, company_name IS NULL, production_field IS NULL, producing_formation IS NULL, well_status_code ASC NULLS LAST, well_type_code ASC NULLS LAST, company_name ASC NULLS LAST, county ASC NULLS LAST, town ASC NULLS LAST, production_field ASC NULLS LAST, producing_formation ASC NULLS LAST, well_name ASC NULLS LAST, new_georeferenced_column ASC NULLS LAST) FILTER (WHERE new_georeferenced_column IS NOT NULL) AS new_georeferenced_column
FROM stage_filings GROUP BY api_well_number, reporting_year

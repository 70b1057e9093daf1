-- One aggregate per well; the whole best well-year comes along as a struct.
WITH wells AS (
  SELECT w.api_well_number AS well, min(w.reporting_year) AS y0, max(w.reporting_year) AS y1,
    sum(w.oil_produced_bbl) AS oil, sum(w.gas_produced_mcf) AS gas, sum(w.water_produced_bbl) AS water,
    first(w ORDER BY w.months_in_production DESC, w.oil_produced_bbl + w.gas_produced_mcf + w.water_produced_bbl DESC,
      w.reporting_year DESC NULLS FIRST) AS best
  FROM dedup_well_years w WHERE w.api_well_number IS NOT NULL GROUP BY 1
)
SELECT md5(well) AS well_sk, well AS api_well_number, y0 AS first_year, y1 AS last_year,
  oil AS lifetime_oil_bbl, gas AS lifetime_gas_mcf, water AS lifetime_water_bbl,
  best.well_status_code, ifnull(s.status_desc, 'Unknown / Not Applicable') AS well_status_desc,
  best.well_type_code, ifnull(t.type_desc, 'Unknown / Other') AS well_type_desc,
  best.company_name, best.county, best.town, best.production_field, best.producing_formation, best.well_name,
  best.new_georeferenced_column
FROM wells LEFT JOIN status_codes s ON s.status_code = best.well_status_code LEFT JOIN type_codes t ON t.type_code = best.well_type_code

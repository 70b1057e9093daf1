-- Every delivered row with its part in the well-year.
WITH gate AS (
  SELECT source_file, sum(null_key) = 0 AND sum(negative) = 0 AS accepted FROM _file_flags GROUP BY source_file
), staged AS (
  SELECT source_file, line_no, api_well_number, CAST(round(reporting_year) AS BIGINT) AS reporting_year, accepted,
    CAST(round(months_in_production) AS BIGINT) AS months, oil_produced_bbl AS oil, gas_produced_mcf AS gas, water_produced_bbl AS water,
    upper(trim(well_status_code)) AS status, upper(trim(well_type_code)) AS type, trim(company_name) AS company, trim(county) AS county,
    trim(town) AS town, trim(production_field) AS field, trim(producing_formation) AS formation, trim(well_name) AS name,
    trim(new_georeferenced_column) AS place
  FROM _clean_rows JOIN gate USING (source_file)
), ranked AS (
  SELECT *, sum(oil) OVER (PARTITION BY accepted, api_well_number, reporting_year) AS year_oil,
    row_number() OVER (PARTITION BY accepted, api_well_number, reporting_year ORDER BY months DESC NULLS LAST,
      ifnull(oil, 0) + ifnull(gas, 0) + ifnull(water, 0) DESC, name IS NULL, company IS NULL, field IS NULL, formation IS NULL,
      status NULLS LAST, type NULLS LAST, company NULLS LAST, county NULLS LAST, town NULLS LAST, field NULLS LAST, formation NULLS LAST,
      name NULLS LAST, place NULLS LAST, source_file, line_no, oil DESC NULLS LAST, gas DESC NULLS LAST) AS nth
  FROM staged
)
SELECT source_file, line_no, api_well_number, reporting_year, accepted,
  CASE WHEN accepted THEN ifnull(oil, 0) ELSE 0 END AS oil, CASE WHEN accepted THEN ifnull(gas, 0) ELSE 0 END AS gas,
  CASE WHEN accepted THEN ifnull(water, 0) ELSE 0 END AS water,
  CASE WHEN accepted AND year_oil <> 0 THEN ifnull(oil, 0) / year_oil END AS oil_share, accepted AND nth = 1 AS gives_attributes
FROM ranked

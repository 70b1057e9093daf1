-- Cleaned report rows: null tokens (exact, before trimming), white space
-- stripped (Unicode spaces too), codes upper-cased, numbers parsed.
WITH tokens AS (SELECT DISTINCT token FROM null_tokens),
nulled AS (
  SELECT source_file, line_no, received_at,
    CASE WHEN api_well_number IN (SELECT token FROM tokens) THEN NULL ELSE api_well_number END AS api_well_number,
    CASE WHEN county IN (SELECT token FROM tokens) THEN NULL ELSE county END AS county,
    CASE WHEN company_name IN (SELECT token FROM tokens) THEN NULL ELSE company_name END AS company_name,
    CASE WHEN api_hole_number IN (SELECT token FROM tokens) THEN NULL ELSE api_hole_number END AS api_hole_number,
    CASE WHEN sidetrack_code IN (SELECT token FROM tokens) THEN NULL ELSE sidetrack_code END AS sidetrack_code,
    CASE WHEN completion_code IN (SELECT token FROM tokens) THEN NULL ELSE completion_code END AS completion_code,
    CASE WHEN well_type_code IN (SELECT token FROM tokens) THEN NULL ELSE well_type_code END AS well_type_code,
    CASE WHEN production_field IN (SELECT token FROM tokens) THEN NULL ELSE production_field END AS production_field,
    CASE WHEN well_status_code IN (SELECT token FROM tokens) THEN NULL ELSE well_status_code END AS well_status_code,
    CASE WHEN well_name IN (SELECT token FROM tokens) THEN NULL ELSE well_name END AS well_name,
    CASE WHEN town IN (SELECT token FROM tokens) THEN NULL ELSE town END AS town,
    CASE WHEN producing_formation IN (SELECT token FROM tokens) THEN NULL ELSE producing_formation END AS producing_formation,
    CASE WHEN months_in_production IN (SELECT token FROM tokens) THEN NULL ELSE months_in_production END AS months_in_production,
    CASE WHEN gas_produced_mcf IN (SELECT token FROM tokens) THEN NULL ELSE gas_produced_mcf END AS gas_produced_mcf,
    CASE WHEN water_produced_bbl IN (SELECT token FROM tokens) THEN NULL ELSE water_produced_bbl END AS water_produced_bbl,
    CASE WHEN oil_produced_bbl IN (SELECT token FROM tokens) THEN NULL ELSE oil_produced_bbl END AS oil_produced_bbl,
    CASE WHEN reporting_year IN (SELECT token FROM tokens) THEN NULL ELSE reporting_year END AS reporting_year,
    CASE WHEN new_georeferenced_column IN (SELECT token FROM tokens) THEN NULL ELSE new_georeferenced_column END AS new_georeferenced_column
  FROM well_filings
),
stripped AS (
  SELECT source_file, line_no, received_at,
    regexp_replace(api_well_number, '^[\s\x0b\x1c-\x1f\x{85}\p{Z}]+|[\s\x0b\x1c-\x1f\x{85}\p{Z}]+$', '', 'g') AS api_well_number,
    regexp_replace(county, '^[\s\x0b\x1c-\x1f\x{85}\p{Z}]+|[\s\x0b\x1c-\x1f\x{85}\p{Z}]+$', '', 'g') AS county,
    regexp_replace(company_name, '^[\s\x0b\x1c-\x1f\x{85}\p{Z}]+|[\s\x0b\x1c-\x1f\x{85}\p{Z}]+$', '', 'g') AS company_name,
    regexp_replace(api_hole_number, '^[\s\x0b\x1c-\x1f\x{85}\p{Z}]+|[\s\x0b\x1c-\x1f\x{85}\p{Z}]+$', '', 'g') AS api_hole_number,
    regexp_replace(sidetrack_code, '^[\s\x0b\x1c-\x1f\x{85}\p{Z}]+|[\s\x0b\x1c-\x1f\x{85}\p{Z}]+$', '', 'g') AS sidetrack_code,
    regexp_replace(completion_code, '^[\s\x0b\x1c-\x1f\x{85}\p{Z}]+|[\s\x0b\x1c-\x1f\x{85}\p{Z}]+$', '', 'g') AS completion_code,
    regexp_replace(well_type_code, '^[\s\x0b\x1c-\x1f\x{85}\p{Z}]+|[\s\x0b\x1c-\x1f\x{85}\p{Z}]+$', '', 'g') AS well_type_code,
    regexp_replace(production_field, '^[\s\x0b\x1c-\x1f\x{85}\p{Z}]+|[\s\x0b\x1c-\x1f\x{85}\p{Z}]+$', '', 'g') AS production_field,
    regexp_replace(well_status_code, '^[\s\x0b\x1c-\x1f\x{85}\p{Z}]+|[\s\x0b\x1c-\x1f\x{85}\p{Z}]+$', '', 'g') AS well_status_code,
    regexp_replace(well_name, '^[\s\x0b\x1c-\x1f\x{85}\p{Z}]+|[\s\x0b\x1c-\x1f\x{85}\p{Z}]+$', '', 'g') AS well_name,
    regexp_replace(town, '^[\s\x0b\x1c-\x1f\x{85}\p{Z}]+|[\s\x0b\x1c-\x1f\x{85}\p{Z}]+$', '', 'g') AS town,
    regexp_replace(producing_formation, '^[\s\x0b\x1c-\x1f\x{85}\p{Z}]+|[\s\x0b\x1c-\x1f\x{85}\p{Z}]+$', '', 'g') AS producing_formation,
    regexp_replace(months_in_production, '^[\s\x0b\x1c-\x1f\x{85}\p{Z}]+|[\s\x0b\x1c-\x1f\x{85}\p{Z}]+$', '', 'g') AS months_in_production,
    regexp_replace(gas_produced_mcf, '^[\s\x0b\x1c-\x1f\x{85}\p{Z}]+|[\s\x0b\x1c-\x1f\x{85}\p{Z}]+$', '', 'g') AS gas_produced_mcf,
    regexp_replace(water_produced_bbl, '^[\s\x0b\x1c-\x1f\x{85}\p{Z}]+|[\s\x0b\x1c-\x1f\x{85}\p{Z}]+$', '', 'g') AS water_produced_bbl,
    regexp_replace(oil_produced_bbl, '^[\s\x0b\x1c-\x1f\x{85}\p{Z}]+|[\s\x0b\x1c-\x1f\x{85}\p{Z}]+$', '', 'g') AS oil_produced_bbl,
    regexp_replace(reporting_year, '^[\s\x0b\x1c-\x1f\x{85}\p{Z}]+|[\s\x0b\x1c-\x1f\x{85}\p{Z}]+$', '', 'g') AS reporting_year,
    regexp_replace(new_georeferenced_column, '^[\s\x0b\x1c-\x1f\x{85}\p{Z}]+|[\s\x0b\x1c-\x1f\x{85}\p{Z}]+$', '', 'g') AS new_georeferenced_column
  FROM nulled
)
SELECT source_file, line_no, received_at,
  api_well_number,
  county,
  company_name,
  api_hole_number,
  sidetrack_code,
  completion_code,
  upper(well_type_code) AS well_type_code,
  production_field,
  upper(well_status_code) AS well_status_code,
  well_name,
  town,
  producing_formation,
  CASE WHEN regexp_full_match(replace(months_in_production, ',', ''), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(replace(months_in_production, ',', '') AS DOUBLE) END AS months_in_production,
  CASE WHEN regexp_full_match(replace(gas_produced_mcf, ',', ''), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(replace(gas_produced_mcf, ',', '') AS DOUBLE) END AS gas_produced_mcf,
  CASE WHEN regexp_full_match(replace(water_produced_bbl, ',', ''), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(replace(water_produced_bbl, ',', '') AS DOUBLE) END AS water_produced_bbl,
  CASE WHEN regexp_full_match(replace(oil_produced_bbl, ',', ''), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(replace(oil_produced_bbl, ',', '') AS DOUBLE) END AS oil_produced_bbl,
  CASE WHEN regexp_full_match(replace(reporting_year, ',', ''), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(replace(reporting_year, ',', '') AS DOUBLE) END AS reporting_year,
  new_georeferenced_column
FROM stripped

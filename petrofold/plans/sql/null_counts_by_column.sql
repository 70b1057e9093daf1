-- Raw NULLs per report column, counting reader-default tokens as NULL.
WITH t AS (SELECT token FROM null_tokens WHERE origin = 'reader_default'),
counts AS (
  SELECT
    count(*) FILTER (WHERE api_well_number IS NULL OR api_well_number IN (SELECT token FROM t)) AS api_well_number,
    count(*) FILTER (WHERE county IS NULL OR county IN (SELECT token FROM t)) AS county,
    count(*) FILTER (WHERE company_name IS NULL OR company_name IN (SELECT token FROM t)) AS company_name,
    count(*) FILTER (WHERE api_hole_number IS NULL OR api_hole_number IN (SELECT token FROM t)) AS api_hole_number,
    count(*) FILTER (WHERE sidetrack_code IS NULL OR sidetrack_code IN (SELECT token FROM t)) AS sidetrack_code,
    count(*) FILTER (WHERE completion_code IS NULL OR completion_code IN (SELECT token FROM t)) AS completion_code,
    count(*) FILTER (WHERE well_type_code IS NULL OR well_type_code IN (SELECT token FROM t)) AS well_type_code,
    count(*) FILTER (WHERE production_field IS NULL OR production_field IN (SELECT token FROM t)) AS production_field,
    count(*) FILTER (WHERE well_status_code IS NULL OR well_status_code IN (SELECT token FROM t)) AS well_status_code,
    count(*) FILTER (WHERE well_name IS NULL OR well_name IN (SELECT token FROM t)) AS well_name,
    count(*) FILTER (WHERE town IS NULL OR town IN (SELECT token FROM t)) AS town,
    count(*) FILTER (WHERE producing_formation IS NULL OR producing_formation IN (SELECT token FROM t)) AS producing_formation,
    count(*) FILTER (WHERE months_in_production IS NULL OR months_in_production IN (SELECT token FROM t)) AS months_in_production,
    count(*) FILTER (WHERE gas_produced_mcf IS NULL OR gas_produced_mcf IN (SELECT token FROM t)) AS gas_produced_mcf,
    count(*) FILTER (WHERE water_produced_bbl IS NULL OR water_produced_bbl IN (SELECT token FROM t)) AS water_produced_bbl,
    count(*) FILTER (WHERE oil_produced_bbl IS NULL OR oil_produced_bbl IN (SELECT token FROM t)) AS oil_produced_bbl,
    count(*) FILTER (WHERE reporting_year IS NULL OR reporting_year IN (SELECT token FROM t)) AS reporting_year,
    count(*) FILTER (WHERE new_georeferenced_column IS NULL OR new_georeferenced_column IN (SELECT token FROM t)) AS new_georeferenced_column
  FROM well_filings
)
SELECT column_name, CAST((SELECT count(*) FROM well_filings) AS BIGINT) AS rows, CAST(null_count AS BIGINT) AS null_count
FROM (UNPIVOT counts ON COLUMNS(*) INTO NAME column_name VALUE null_count)

-- Per well-year and attribute, the value in most rows; ties to the most months, then the smallest value.
WITH counted AS (
  SELECT api_well_number, reporting_year, 'well_status_code' AS attr, well_status_code AS value, count(*) AS n,
    max(months_in_production) AS w
  FROM stage_filings WHERE well_status_code IS NOT NULL GROUP BY api_well_number, reporting_year, well_status_code
  UNION ALL
  SELECT api_well_number, reporting_year, 'well_type_code' AS attr, well_type_code AS value, count(*) AS n,
    max(months_in_production) AS w
  FROM stage_filings WHERE well_type_code IS NOT NULL GROUP BY api_well_number, reporting_year, well_type_code
  UNION ALL
  SELECT api_well_number, reporting_year, 'company_name' AS attr, company_name AS value, count(*) AS n,
    max(months_in_production) AS w
  FROM stage_filings WHERE company_name IS NOT NULL GROUP BY api_well_number, reporting_year, company_name
  UNION ALL
  SELECT api_well_number, reporting_year, 'county' AS attr, county AS value, count(*) AS n,
    max(months_in_production) AS w
  FROM stage_filings WHERE county IS NOT NULL GROUP BY api_well_number, reporting_year, county
  UNION ALL
  SELECT api_well_number, reporting_year, 'town' AS attr, town AS value, count(*) AS n,
    max(months_in_production) AS w
  FROM stage_filings WHERE town IS NOT NULL GROUP BY api_well_number, reporting_year, town
  UNION ALL
  SELECT api_well_number, reporting_year, 'production_field' AS attr, production_field AS value, count(*) AS n,
    max(months_in_production) AS w
  FROM stage_filings WHERE production_field IS NOT NULL GROUP BY api_well_number, reporting_year, production_field
  UNION ALL
  SELECT api_well_number, reporting_year, 'producing_formation' AS attr, producing_formation AS value, count(*) AS n,
    max(months_in_production) AS w
  FROM stage_filings WHERE producing_formation IS NOT NULL GROUP BY api_well_number, reporting_year, producing_formation
  UNION ALL
  SELECT api_well_number, reporting_year, 'well_name' AS attr, well_name AS value, count(*) AS n,
    max(months_in_production) AS w
  FROM stage_filings WHERE well_name IS NOT NULL GROUP BY api_well_number, reporting_year, well_name
  UNION ALL
  SELECT api_well_number, reporting_year, 'new_georeferenced_column' AS attr, new_georeferenced_column AS value, count(*) AS n,
    max(months_in_production) AS w
  FROM stage_filings WHERE new_georeferenced_column IS NOT NULL GROUP BY api_well_number, reporting_year, new_georeferenced_column
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY api_well_number, reporting_year, attr
    ORDER BY n DESC, w DESC NULLS LAST, value) AS rk FROM counted
),
keys AS (SELECT DISTINCT api_well_number, reporting_year FROM stage_filings)
SELECT k.api_well_number, k.reporting_year,
  max(CASE WHEN r.attr = 'well_status_code' THEN r.value END) AS well_status_code,
  max(CASE WHEN r.attr = 'well_type_code' THEN r.value END) AS well_type_code,
  max(CASE WHEN r.attr = 'company_name' THEN r.value END) AS company_name,
  max(CASE WHEN r.attr = 'county' THEN r.value END) AS county,
  max(CASE WHEN r.attr = 'town' THEN r.value END) AS town,
  max(CASE WHEN r.attr = 'production_field' THEN r.value END) AS production_field,
  max(CASE WHEN r.attr = 'producing_formation' THEN r.value END) AS producing_formation,
  max(CASE WHEN r.attr = 'well_name' THEN r.value END) AS well_name,
  max(CASE WHEN r.attr = 'new_georeferenced_column' THEN r.value END) AS new_georeferenced_column
FROM keys k LEFT JOIN ranked r
  ON r.rk = 1 AND r.api_well_number IS NOT DISTINCT FROM k.api_well_number
 AND r.reporting_year IS NOT DISTINCT FROM k.reporting_year
GROUP BY k.api_well_number, k.reporting_year

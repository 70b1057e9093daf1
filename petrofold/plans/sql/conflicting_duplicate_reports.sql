-- Repeated well-years and whether their reports disagree.
SELECT *, status_values > 1 OR company_values > 1 OR months_values > 1 AS conflicting FROM (
  SELECT api_well_number, reporting_year, CAST(count(*) AS BIGINT) AS rows,
    CAST(count(DISTINCT well_status_code) AS BIGINT) AS status_values,
    CAST(count(DISTINCT company_name) AS BIGINT) AS company_values,
    CAST(count(DISTINCT months_in_production) AS BIGINT) AS months_values
  FROM stage_filings GROUP BY api_well_number, reporting_year HAVING count(*) >= 2
)

-- Repeated (well, year) keys of the well-years.
SELECT api_well_number, reporting_year, CAST(count(*) AS BIGINT) AS rows FROM dedup_well_years
GROUP BY api_well_number, reporting_year HAVING count(*) > 1

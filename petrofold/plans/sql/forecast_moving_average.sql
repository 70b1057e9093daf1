-- Mean of the last three reported years' oil.
SELECT api_well_number, max(reporting_year) + 1 AS forecast_year, avg(oil_produced_bbl) AS forecast_oil,
  CAST(count(*) AS INTEGER) AS points
FROM (SELECT *, row_number() OVER (PARTITION BY api_well_number ORDER BY reporting_year DESC) AS rn FROM _well_years)
WHERE rn <= 3 GROUP BY api_well_number

-- Last observed oil carried one year forward.
SELECT api_well_number, reporting_year + 1 AS forecast_year, oil_produced_bbl AS forecast_oil FROM (
  SELECT *, row_number() OVER (PARTITION BY api_well_number ORDER BY reporting_year DESC) AS rn FROM _well_years
) WHERE rn = 1

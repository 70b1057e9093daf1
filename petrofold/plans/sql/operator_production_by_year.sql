-- Production and distinct wells per operator name and year.
SELECT company_name, reporting_year, CAST(count(DISTINCT api_well_number) AS BIGINT) AS wells,
  sum(oil_produced_bbl) AS oil, sum(gas_produced_mcf) AS gas, sum(water_produced_bbl) AS water
FROM _well_years GROUP BY company_name, reporting_year

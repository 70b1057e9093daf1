-- Production and distinct wells per county and year from the fact.
SELECT county, reporting_year, CAST(count(DISTINCT well_sk) AS BIGINT) AS wells,
  sum(oil_produced_bbl) AS oil, sum(gas_produced_mcf) AS gas, sum(water_produced_bbl) AS water
FROM build_fct_annual_production GROUP BY county, reporting_year

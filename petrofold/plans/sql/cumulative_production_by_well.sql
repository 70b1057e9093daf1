-- Running totals per well through its years.
SELECT api_well_number, reporting_year,
  sum(oil_produced_bbl) OVER w AS cum_oil,
  sum(gas_produced_mcf) OVER w AS cum_gas,
  sum(water_produced_bbl) OVER w AS cum_water
FROM _well_years
WINDOW w AS (PARTITION BY api_well_number ORDER BY reporting_year ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)

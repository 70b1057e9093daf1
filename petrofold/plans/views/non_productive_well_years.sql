-- Well-years without oil and gas, or without a month of production.
SELECT well_sk, api_well_number, reporting_year, oil_produced_bbl, gas_produced_mcf, months_in_production
FROM MARTS.build_fct_annual_production
WHERE (oil_produced_bbl = 0 AND gas_produced_mcf = 0) OR months_in_production = 0

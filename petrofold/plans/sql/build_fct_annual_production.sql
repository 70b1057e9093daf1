-- Production fact: well-years with both keys present.
SELECT md5(api_well_number) AS well_sk, reporting_year AS year_sk,
  oil_produced_bbl, gas_produced_mcf, water_produced_bbl, months_in_production,
  api_well_number, reporting_year, county
FROM dedup_well_years
WHERE api_well_number IS NOT NULL AND reporting_year IS NOT NULL

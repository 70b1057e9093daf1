-- Per cleaned row: NULL required key, any negative number.
SELECT *,
  CASE WHEN api_well_number IS NULL OR reporting_year IS NULL THEN 1 ELSE 0 END AS null_key,
  CASE WHEN coalesce(months_in_production < 0, false) OR coalesce(gas_produced_mcf < 0, false)
         OR coalesce(water_produced_bbl < 0, false) OR coalesce(oil_produced_bbl < 0, false)
       THEN 1 ELSE 0 END AS negative
FROM _clean_rows

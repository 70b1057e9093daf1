-- Oil, gas and water per reporting year over the well-years.
SELECT reporting_year,
  coalesce(sum(oil_produced_bbl), 0) AS oil_produced_bbl,
  coalesce(sum(gas_produced_mcf), 0) AS gas_produced_mcf,
  coalesce(sum(water_produced_bbl), 0) AS water_produced_bbl
FROM dedup_well_years WHERE reporting_year IS NOT NULL
GROUP BY reporting_year ORDER BY reporting_year

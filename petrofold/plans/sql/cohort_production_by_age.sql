-- Oil by first-year cohort and age, joined to the well dimension.
SELECT d.first_year AS cohort, w.reporting_year - d.first_year AS age,
  CAST(count(DISTINCT w.api_well_number) AS BIGINT) AS wells, sum(w.oil_produced_bbl) AS oil,
  sum(w.oil_produced_bbl) / count(DISTINCT w.api_well_number) AS mean_oil
FROM _well_years w JOIN build_dim_well d ON d.api_well_number = w.api_well_number
GROUP BY 1, 2

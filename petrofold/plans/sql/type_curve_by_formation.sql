-- Mean and median oil per well by dimension formation and years since first oil.
WITH firsts AS (
  SELECT api_well_number, min(reporting_year) FILTER (WHERE oil_produced_bbl > 0) AS first_oil
  FROM _well_years GROUP BY api_well_number
),
aged AS (
  SELECT d.producing_formation, w.reporting_year - f.first_oil AS age, w.oil_produced_bbl
  FROM _well_years w JOIN firsts f ON f.api_well_number = w.api_well_number
  JOIN build_dim_well d ON d.api_well_number = w.api_well_number
  WHERE f.first_oil IS NOT NULL AND w.reporting_year - f.first_oil >= 0
)
SELECT producing_formation, age, CAST(count(*) AS BIGINT) AS wells, avg(oil_produced_bbl) AS mean_oil,
  quantile_cont(oil_produced_bbl, 0.5) AS median_oil
FROM aged GROUP BY producing_formation, age

-- Log-linear fit of positive oil on years since the first positive year.
WITH p AS (
  SELECT api_well_number, reporting_year - min(reporting_year) OVER (PARTITION BY api_well_number) AS t,
    ln(oil_produced_bbl) AS y
  FROM _well_years WHERE oil_produced_bbl > 0
)
SELECT api_well_number, CAST(count(*) AS INTEGER) AS points,
  exp(regr_intercept(y, t)) AS qi, -regr_slope(y, t) AS decline_rate
FROM p GROUP BY api_well_number HAVING count(*) >= 3

-- Years inside each well's span without a well-year row.
SELECT d.api_well_number, CAST(g.y AS BIGINT) AS missing_year
FROM build_dim_well d, range(d.first_year + 1, d.last_year) AS g(y)
WHERE d.first_year IS NOT NULL AND d.last_year IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM dedup_well_years w WHERE w.api_well_number = d.api_well_number AND w.reporting_year = g.y)

-- Wells first and last reported per year.
WITH y AS (
  SELECT first_year AS year FROM build_dim_well WHERE first_year IS NOT NULL
  UNION SELECT last_year FROM build_dim_well WHERE last_year IS NOT NULL
)
SELECT y.year,
  CAST((SELECT count(*) FROM build_dim_well d WHERE d.first_year = y.year) AS BIGINT) AS new_wells,
  CAST((SELECT count(*) FROM build_dim_well d WHERE d.last_year = y.year) AS BIGINT) AS last_reported_wells
FROM y

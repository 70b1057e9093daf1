-- Operator share of a year's oil and its rank that year.
SELECT company_name, reporting_year, oil,
  oil / nullif(sum(oil) OVER (PARTITION BY reporting_year), 0) AS oil_share,
  CAST(rank() OVER (PARTITION BY reporting_year ORDER BY oil DESC) AS INTEGER) AS rank
FROM operator_production_by_year

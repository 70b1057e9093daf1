-- Year dimension as of today.
SELECT reporting_year AS year_sk, reporting_year AS year,
  reporting_year = year(current_date) AS is_current_year,
  reporting_year >= year(current_date) - 4 AS is_last_5_years,
  CAST(floor(reporting_year / 10) * 10 AS BIGINT) AS decade_start,
  CAST(CAST(floor(reporting_year / 10) * 10 AS BIGINT) AS VARCHAR) || 's' AS decade_label
FROM (SELECT DISTINCT reporting_year FROM dedup_well_years WHERE reporting_year IS NOT NULL)

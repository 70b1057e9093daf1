-- Status changes between consecutive reported years.
SELECT from_status, well_status_code AS to_status, CAST(count(*) AS BIGINT) AS transitions,
  CAST(count(DISTINCT api_well_number) AS BIGINT) AS wells
FROM (
  SELECT api_well_number, well_status_code,
    lag(well_status_code) OVER (PARTITION BY api_well_number ORDER BY reporting_year) AS from_status
  FROM _well_years
) WHERE from_status IS NOT NULL AND well_status_code IS NOT NULL AND from_status <> well_status_code
GROUP BY 1, 2

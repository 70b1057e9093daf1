-- Distinct wells per year and status code, with the code's label.
SELECT w.reporting_year, w.well_status_code,
  coalesce(sc.status_desc, 'Unknown / Not Applicable') AS well_status_desc,
  CAST(count(DISTINCT w.api_well_number) AS BIGINT) AS wells
FROM _well_years w
LEFT JOIN status_codes sc ON sc.status_code = w.well_status_code
GROUP BY w.reporting_year, w.well_status_code, sc.status_desc

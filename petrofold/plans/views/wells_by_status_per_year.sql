-- Wells per year by the status they had that year; a well has one row a year.
SELECT w.reporting_year, w.well_status_code, ifnull(any_value(s.status_desc), 'Unknown / Not Applicable') AS well_status_desc, count(*) AS wells
FROM MARTS.dedup_well_years w LEFT JOIN MARTS.status_codes s ON s.status_code = w.well_status_code
WHERE w.api_well_number IS NOT NULL AND w.reporting_year IS NOT NULL
GROUP BY w.reporting_year, w.well_status_code

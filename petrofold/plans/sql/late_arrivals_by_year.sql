-- Rows, files, late rows and last arrival per rounded reporting year.
SELECT CAST(round(reporting_year) AS BIGINT) AS reporting_year, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(DISTINCT source_file) AS BIGINT) AS files,
  CAST(count(*) FILTER (WHERE received_at >= make_timestamp(CAST(round(reporting_year) AS BIGINT) + 2, 1, 1, 0, 0, 0)) AS BIGINT) AS late_rows,
  max(received_at) AS last_received
FROM _clean_rows WHERE reporting_year IS NOT NULL GROUP BY 1

-- Files, rows and late rows per arrival day.
SELECT CAST(received_at AS DATE) AS arrival_date, CAST(count(DISTINCT source_file) AS BIGINT) AS files,
  CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE round(reporting_year) <= year(received_at) - 2) AS BIGINT) AS late_rows
FROM _clean_rows GROUP BY 1

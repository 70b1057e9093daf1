-- Per delivered file, rejecting files in which a well-year repeats.
WITH per_key AS (
  SELECT source_file, api_well_number, reporting_year, count(*) AS n,
    sum(null_key) AS null_key, sum(negative) AS negative
  FROM _file_flags GROUP BY source_file, api_well_number, reporting_year
)
SELECT source_file,
  CAST(sum(n) AS BIGINT) AS rows,
  CAST(sum(null_key) AS BIGINT) AS null_key_rows,
  CAST(sum(negative) AS BIGINT) AS negative_rows,
  CAST(sum(CASE WHEN n > 1 THEN n ELSE 0 END) AS BIGINT) AS repeated_key_rows,
  sum(null_key) = 0 AND sum(negative) = 0 AND sum(CASE WHEN n > 1 THEN n ELSE 0 END) = 0 AS accepted
FROM per_key GROUP BY source_file

-- Per delivered file: rows, NULL-key rows, negative rows, rows whose well-year
-- (NULLs equal) occurs more than once in the whole input, and acceptance.
WITH key_rows AS (
  SELECT api_well_number, reporting_year, count(*) AS n
  FROM _clean_rows GROUP BY api_well_number, reporting_year
)
SELECT f.source_file,
  CAST(count(*) AS BIGINT) AS rows,
  CAST(sum(f.null_key) AS BIGINT) AS null_key_rows,
  CAST(sum(f.negative) AS BIGINT) AS negative_rows,
  CAST(sum(CASE WHEN k.n > 1 THEN 1 ELSE 0 END) AS BIGINT) AS duplicate_key_rows,
  sum(f.null_key) = 0 AND sum(f.negative) = 0 AS accepted
FROM _file_flags f
JOIN key_rows k
  ON k.api_well_number IS NOT DISTINCT FROM f.api_well_number
 AND k.reporting_year IS NOT DISTINCT FROM f.reporting_year
GROUP BY f.source_file

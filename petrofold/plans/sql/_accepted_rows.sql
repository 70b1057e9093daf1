-- Cleaned rows of files without NULL keys or negative numbers.
SELECT * FROM _clean_rows
WHERE source_file IN (
  SELECT source_file FROM _file_flags GROUP BY source_file
  HAVING sum(null_key) = 0 AND sum(negative) = 0
)

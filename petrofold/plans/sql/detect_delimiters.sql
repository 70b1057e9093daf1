-- Delimiter guessed from the header line outside quoted sections.
WITH h AS (
  SELECT file_name,
    regexp_replace(regexp_replace(split_part(regexp_replace(content, '^\x{FEFF}', ''), chr(10), 1), '\r$', ''), '"[^"]*("|$)', '', 'g') AS line
  FROM filing_files
),
c AS (
  SELECT file_name,
    length(line) - length(replace(line, ',', '')) AS c1, length(line) - length(replace(line, ';', '')) AS c2,
    length(line) - length(replace(line, '|', '')) AS c3, length(line) - length(replace(line, chr(9), '')) AS c4
  FROM h
)
SELECT file_name,
  CASE WHEN greatest(c1, c2, c3, c4) = 0
         OR (CAST(c1 = greatest(c1, c2, c3, c4) AS INT) + CAST(c2 = greatest(c1, c2, c3, c4) AS INT)
           + CAST(c3 = greatest(c1, c2, c3, c4) AS INT) + CAST(c4 = greatest(c1, c2, c3, c4) AS INT)) > 1 THEN ','
       WHEN c1 = greatest(c1, c2, c3, c4) THEN ','
       WHEN c2 = greatest(c1, c2, c3, c4) THEN ';'
       WHEN c3 = greatest(c1, c2, c3, c4) THEN '|'
       ELSE chr(9) END AS delimiter
FROM c

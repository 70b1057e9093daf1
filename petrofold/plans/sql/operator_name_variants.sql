-- Operator spellings that fold to the same letters and digits.
WITH n AS (
  SELECT company_name, count(*) AS k, upper(regexp_replace(company_name, '[^\p{L}\p{N}]', '', 'g')) AS folded_name
  FROM _clean_rows WHERE company_name IS NOT NULL GROUP BY company_name
)
SELECT folded_name, list_sort(list(company_name)) AS variants, CAST(sum(k) AS BIGINT) AS rows
FROM n GROUP BY folded_name HAVING count(*) >= 2

-- Operators filing at least one percent of the staged rows, with their row counts.
WITH c AS (SELECT company_name, count(*) AS n FROM stage_filings WHERE company_name IS NOT NULL GROUP BY company_name)
SELECT company_name, CAST(n AS DOUBLE) AS approx_rows FROM c WHERE n >= 0.01 * (SELECT sum(n) FROM c)

-- Staged years after the current year.
SELECT reporting_year, CAST(count(*) AS BIGINT) AS rows FROM stage_filings
WHERE reporting_year > year(current_date) GROUP BY reporting_year

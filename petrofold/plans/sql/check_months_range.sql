-- Staged months outside 0..12.
SELECT months_in_production, CAST(count(*) AS BIGINT) AS rows FROM stage_filings
WHERE months_in_production < 0 OR months_in_production > 12 GROUP BY months_in_production

-- Data rows of each exported result table.
SELECT 'snapshot' AS export, CAST(count(*) AS BIGINT) AS rows FROM dedup_well_years
UNION ALL SELECT 'missingness', 16
UNION ALL SELECT 'totals_by_year', count(*) FROM totals_by_year
UNION ALL SELECT 'top20_wells_oil', count(*) FROM top_wells_by_lifetime_oil
UNION ALL SELECT 'oil_yearly_series', count(*) FROM oil_yearly_series

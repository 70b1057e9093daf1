-- Summary statistics per numeric well-year column; quartiles interpolate linearly.
WITH v AS (
  SELECT 'reporting_year' AS column_name, CAST(reporting_year AS DOUBLE) AS v FROM dedup_well_years
  UNION ALL
  SELECT 'months_in_production' AS column_name, CAST(months_in_production AS DOUBLE) AS v FROM dedup_well_years
  UNION ALL
  SELECT 'oil_produced_bbl' AS column_name, CAST(oil_produced_bbl AS DOUBLE) AS v FROM dedup_well_years
  UNION ALL
  SELECT 'gas_produced_mcf' AS column_name, CAST(gas_produced_mcf AS DOUBLE) AS v FROM dedup_well_years
  UNION ALL
  SELECT 'water_produced_bbl' AS column_name, CAST(water_produced_bbl AS DOUBLE) AS v FROM dedup_well_years
  UNION ALL
  SELECT 'records_aggregated' AS column_name, CAST(records_aggregated AS DOUBLE) AS v FROM dedup_well_years
),
names AS (SELECT * FROM (VALUES ('reporting_year'), ('months_in_production'), ('oil_produced_bbl'), ('gas_produced_mcf'), ('water_produced_bbl'), ('records_aggregated')) AS t(column_name))
SELECT n.column_name, CAST(count(v.v) AS BIGINT) AS count, avg(v.v) AS mean,
  CASE WHEN count(v.v) >= 2 THEN stddev_samp(v.v) END AS std, min(v.v) AS min,
  quantile_cont(v.v, 0.25) AS p25, quantile_cont(v.v, 0.5) AS p50, quantile_cont(v.v, 0.75) AS p75, max(v.v) AS max
FROM names n LEFT JOIN v ON v.column_name = n.column_name AND v.v IS NOT NULL GROUP BY n.column_name

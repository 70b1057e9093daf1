-- NULL share of each staged measure against 0.6.
WITH t AS (SELECT count(*) AS n,
  count(*) FILTER (WHERE gas_produced_mcf IS NULL) AS g,
  count(*) FILTER (WHERE water_produced_bbl IS NULL) AS w,
  count(*) FILTER (WHERE oil_produced_bbl IS NULL) AS o FROM stage_filings),
l AS (
  SELECT 'gas_produced_mcf' AS column_name, n, g AS k FROM t
  UNION ALL SELECT 'water_produced_bbl', n, w FROM t
  UNION ALL SELECT 'oil_produced_bbl', n, o FROM t
)
SELECT column_name, CAST(n AS BIGINT) AS total_rows, CAST(k AS BIGINT) AS null_rows,
  coalesce(k / nullif(n, 0), 0.0) AS null_ratio, coalesce(k / nullif(n, 0), 0.0) > 0.6 AS failed
FROM l

-- Filled count, distinct count and most frequent value per text well-year column.
WITH v AS (
  SELECT 'api_well_number' AS column_name, api_well_number AS value FROM dedup_well_years
  UNION ALL
  SELECT 'well_status_code' AS column_name, well_status_code AS value FROM dedup_well_years
  UNION ALL
  SELECT 'well_type_code' AS column_name, well_type_code AS value FROM dedup_well_years
  UNION ALL
  SELECT 'company_name' AS column_name, company_name AS value FROM dedup_well_years
  UNION ALL
  SELECT 'county' AS column_name, county AS value FROM dedup_well_years
  UNION ALL
  SELECT 'town' AS column_name, town AS value FROM dedup_well_years
  UNION ALL
  SELECT 'production_field' AS column_name, production_field AS value FROM dedup_well_years
  UNION ALL
  SELECT 'producing_formation' AS column_name, producing_formation AS value FROM dedup_well_years
  UNION ALL
  SELECT 'well_name' AS column_name, well_name AS value FROM dedup_well_years
  UNION ALL
  SELECT 'new_georeferenced_column' AS column_name, new_georeferenced_column AS value FROM dedup_well_years
),
names AS (SELECT * FROM (VALUES ('api_well_number'), ('well_status_code'), ('well_type_code'), ('company_name'), ('county'), ('town'), ('production_field'), ('producing_formation'), ('well_name'), ('new_georeferenced_column')) AS t(column_name)),
c AS (SELECT column_name, value, count(*) AS n FROM v WHERE value IS NOT NULL GROUP BY 1, 2),
top AS (SELECT column_name, value, n, row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value) AS rk FROM c)
SELECT names.column_name, CAST(coalesce((SELECT sum(n) FROM c WHERE c.column_name = names.column_name), 0) AS BIGINT) AS count,
  CAST((SELECT count(*) FROM c WHERE c.column_name = names.column_name) AS BIGINT) AS distinct,
  t.value AS top, CAST(coalesce(t.n, 0) AS BIGINT) AS freq
FROM names LEFT JOIN top t ON t.column_name = names.column_name AND t.rk = 1

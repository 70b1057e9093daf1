-- Measure totals across the layers.
WITH s AS (SELECT count(*) AS n, sum(coalesce(oil_produced_bbl, 0)) AS oil, sum(coalesce(gas_produced_mcf, 0)) AS gas,
             sum(coalesce(water_produced_bbl, 0)) AS water FROM stage_filings),
w AS (SELECT sum(records_aggregated) AS n, sum(oil_produced_bbl) AS oil, sum(gas_produced_mcf) AS gas,
             sum(water_produced_bbl) AS water FROM dedup_well_years),
d AS (SELECT sum(lifetime_oil_bbl) AS oil, sum(lifetime_gas_mcf) AS gas, sum(lifetime_water_bbl) AS water FROM build_dim_well),
f AS (SELECT sum(oil_produced_bbl) AS oil, sum(gas_produced_mcf) AS gas, sum(water_produced_bbl) AS water FROM build_fct_annual_production),
l AS (
  SELECT 'oil' AS measure, s.oil AS a, w.oil AS b, d.oil AS c, f.oil AS e, s.n AS sn, w.n AS wn FROM s, w, d, f
  UNION ALL SELECT 'gas', s.gas, w.gas, d.gas, f.gas, s.n, w.n FROM s, w, d, f
  UNION ALL SELECT 'water', s.water, w.water, d.water, f.water, s.n, w.n FROM s, w, d, f
)
SELECT measure, coalesce(a, 0) AS staging_total, coalesce(b, 0) AS well_year_total, coalesce(c, 0) AS dim_well_total,
  coalesce(e, 0) AS fact_total, CAST(sn AS BIGINT) AS staging_rows, CAST(coalesce(wn, 0) AS BIGINT) AS records_total,
  abs(coalesce(b, 0) - coalesce(a, 0)) <= 1e-9 * greatest(abs(coalesce(a, 0)), abs(coalesce(b, 0)), abs(coalesce(c, 0)), abs(coalesce(e, 0)), 1)
  AND abs(coalesce(c, 0) - coalesce(a, 0)) <= 1e-9 * greatest(abs(coalesce(a, 0)), abs(coalesce(b, 0)), abs(coalesce(c, 0)), abs(coalesce(e, 0)), 1)
  AND abs(coalesce(e, 0) - coalesce(a, 0)) <= 1e-9 * greatest(abs(coalesce(a, 0)), abs(coalesce(b, 0)), abs(coalesce(c, 0)), abs(coalesce(e, 0)), 1) AS balanced
FROM l

-- Volumes far from the median of the two positive years before and after.
WITH v AS (
  SELECT api_well_number, reporting_year, 'oil' AS measure, oil_produced_bbl AS volume FROM _well_years
  UNION ALL SELECT api_well_number, reporting_year, 'gas', gas_produced_mcf FROM _well_years
  UNION ALL SELECT api_well_number, reporting_year, 'water', water_produced_bbl FROM _well_years
), numbered AS (
  SELECT *, row_number() OVER (PARTITION BY api_well_number, measure ORDER BY reporting_year) AS place FROM v WHERE volume > 0
), compared AS (
  SELECT a.api_well_number, a.reporting_year, a.measure, a.volume, median(b.volume) AS expected
  FROM numbered a JOIN numbered b ON a.api_well_number = b.api_well_number AND a.measure = b.measure AND abs(a.place - b.place) BETWEEN 1 AND 2
  GROUP BY ALL HAVING count(*) >= 3
)
SELECT *, volume / expected AS ratio FROM compared WHERE volume > 10 * expected OR volume < expected / 10

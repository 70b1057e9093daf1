-- Each forecast is made from the earlier rows alone, joined to the year it is for.
WITH w AS (
  SELECT api_well_number AS well, reporting_year AS year, oil_produced_bbl AS oil, row_number() OVER (PARTITION BY api_well_number ORDER BY reporting_year) AS nth FROM _well_years
), asked AS (
  SELECT well, year, oil, nth FROM w
  UNION ALL SELECT well, max(year) + 1, NULL, max(nth) + 1 FROM w GROUP BY well
), tried AS (
  SELECT a.well, a.year, a.oil, a.nth, max_by(b.oil, b.nth) AS naive, avg(b.oil) FILTER (b.nth >= a.nth - 3) AS moving_average,
    CASE WHEN count(*) FILTER (b.oil > 0) >= 3 THEN exp(regr_intercept(ln(b.oil), b.year - a.year) FILTER (b.oil > 0)) ELSE max_by(b.oil, b.nth) END AS decline
  FROM asked a JOIN w b ON a.well = b.well AND b.nth < a.nth GROUP BY ALL
), errors AS (
  SELECT well, count(*) AS backtests, avg(abs(naive - oil)) AS e1, avg(abs(moving_average - oil)) AS e2, avg(abs(decline - oil)) AS e3
  FROM tried WHERE oil IS NOT NULL AND nth > 3 GROUP BY well
), chosen AS (
  SELECT *, CASE WHEN e1 <= least(e2, e3) + 1e-6 THEN 'naive' WHEN e2 <= least(e1, e3) + 1e-6 THEN 'moving_average' ELSE 'decline' END AS method FROM errors
)
SELECT t.well AS api_well_number, ifnull(c.method, 'naive') AS method, CAST(ifnull(c.backtests, 0) AS BIGINT) AS backtests,
  CASE c.method WHEN 'naive' THEN if(e1 < 1e-6, 0, e1) WHEN 'moving_average' THEN if(e2 < 1e-6, 0, e2) WHEN 'decline' THEN if(e3 < 1e-6, 0, e3) END AS mae,
  t.year AS forecast_year,
  CASE ifnull(c.method, 'naive') WHEN 'naive' THEN t.naive WHEN 'moving_average' THEN t.moving_average ELSE t.decline END AS forecast_oil
FROM tried t LEFT JOIN chosen c ON c.well = t.well WHERE t.oil IS NULL

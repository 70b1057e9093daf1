-- Naive and 3-year mean forecasts scored on each well's held-out latest year.
WITH r AS (
  SELECT api_well_number, oil_produced_bbl AS oil,
    row_number() OVER (PARTITION BY api_well_number ORDER BY reporting_year DESC) AS rn,
    count(*) OVER (PARTITION BY api_well_number) AS n
  FROM _well_years
),
k AS (
  SELECT api_well_number, max(CASE WHEN rn = 1 THEN oil END) AS actual,
    max(CASE WHEN rn = 2 THEN oil END) AS naive,
    avg(CASE WHEN rn BETWEEN 2 AND 4 THEN oil END) AS ma
  FROM r WHERE n >= 4 GROUP BY api_well_number
)
SELECT 'naive' AS method, CAST(count(*) AS BIGINT) AS wells, avg(abs(naive - actual)) AS mae, avg(naive - actual) AS bias FROM k
UNION ALL
SELECT 'moving_average', CAST(count(*) AS BIGINT), avg(abs(ma - actual)), avg(ma - actual) FROM k

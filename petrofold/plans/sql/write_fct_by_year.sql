-- Fact rows per reporting year.
SELECT reporting_year, CAST(count(*) AS BIGINT) AS rows FROM build_fct_annual_production GROUP BY reporting_year

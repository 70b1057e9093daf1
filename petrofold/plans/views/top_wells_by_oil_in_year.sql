-- The ten wells with most oil in the latest year.
WITH top AS (
  SELECT well_sk, api_well_number, reporting_year, oil_produced_bbl
  FROM MARTS.build_fct_annual_production
  WHERE year_sk = (SELECT max(year_sk) FROM MARTS.build_fct_annual_production)
  ORDER BY oil_produced_bbl DESC, api_well_number LIMIT 10
)
SELECT row_number() OVER (ORDER BY t.oil_produced_bbl DESC, t.api_well_number) AS rank, t.api_well_number, t.reporting_year, t.oil_produced_bbl,
  w.well_name, w.company_name, w.county, w.well_status_desc, w.well_type_desc
FROM top t LEFT JOIN MARTS.build_dim_well w ON w.well_sk = t.well_sk

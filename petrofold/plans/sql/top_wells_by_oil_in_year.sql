-- Top ten wells by oil in the latest fact year, with dimension attributes.
WITH f AS (
  SELECT *, row_number() OVER (ORDER BY oil_produced_bbl DESC, api_well_number) AS rk
  FROM build_fct_annual_production WHERE year_sk = (SELECT max(year_sk) FROM build_fct_annual_production)
)
SELECT CAST(f.rk AS INTEGER) AS rank, f.api_well_number, f.reporting_year, f.oil_produced_bbl,
  d.well_name, d.company_name, d.county, d.well_status_desc, d.well_type_desc
FROM f LEFT JOIN build_dim_well d ON d.well_sk = f.well_sk WHERE f.rk <= 10

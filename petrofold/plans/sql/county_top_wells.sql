-- Top three lifetime-oil wells per county.
SELECT county, CAST(rk AS INTEGER) AS rank, api_well_number, lifetime_oil_bbl FROM (
  SELECT county, api_well_number, lifetime_oil_bbl,
    row_number() OVER (PARTITION BY county ORDER BY lifetime_oil_bbl DESC, api_well_number) AS rk
  FROM build_dim_well
) WHERE rk <= 3

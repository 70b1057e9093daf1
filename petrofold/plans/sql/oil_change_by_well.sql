-- Year-over-year oil change against the well's previous reported year.
SELECT api_well_number, reporting_year, oil_produced_bbl, prev_oil,
  (oil_produced_bbl - prev_oil) / nullif(prev_oil, 0) AS decline_pct
FROM (
  SELECT api_well_number, reporting_year, oil_produced_bbl,
    lag(oil_produced_bbl) OVER (PARTITION BY api_well_number ORDER BY reporting_year) AS prev_oil
  FROM _well_years
)

-- (ds, y): 1 January of each year and its total oil.
SELECT make_date(CAST(reporting_year AS INTEGER), 1, 1) AS ds, oil_produced_bbl AS y
FROM totals_by_year

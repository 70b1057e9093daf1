-- Earliest plugged year followed by production, and the first such productive year.
WITH pairs AS (
  SELECT p.api_well_number, p.reporting_year AS plugged_year, q.reporting_year AS producing_year
  FROM _well_years p JOIN _well_years q
    ON q.api_well_number = p.api_well_number AND q.reporting_year > p.reporting_year
  WHERE p.well_status_code = 'PA' AND coalesce(q.oil_produced_bbl, 0) + coalesce(q.gas_produced_mcf, 0) > 0
),
first_p AS (SELECT api_well_number, min(plugged_year) AS plugged_year FROM pairs GROUP BY 1)
SELECT f.api_well_number, f.plugged_year, min(p.producing_year) AS producing_year
FROM first_p f JOIN pairs p ON p.api_well_number = f.api_well_number AND p.plugged_year = f.plugged_year
GROUP BY 1, 2

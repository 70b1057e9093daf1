-- Operator changes between consecutive reported years.
SELECT api_well_number, reporting_year, from_company, company_name AS to_company FROM (
  SELECT api_well_number, reporting_year, company_name,
    lag(company_name) OVER (PARTITION BY api_well_number ORDER BY reporting_year) AS from_company
  FROM _well_years
) WHERE from_company IS NOT NULL AND company_name IS NOT NULL AND from_company <> company_name

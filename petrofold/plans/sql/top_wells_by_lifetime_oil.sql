-- The 20 wells with the most oil; ties to the smaller well number.
SELECT api_well_number, sum(coalesce(oil_produced_bbl, 0)) AS oil_produced_bbl
FROM dedup_well_years WHERE api_well_number IS NOT NULL
GROUP BY api_well_number
ORDER BY oil_produced_bbl DESC, api_well_number LIMIT 20

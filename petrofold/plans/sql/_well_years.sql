-- Well-years with both the well and the year present.
SELECT * FROM dedup_well_years WHERE api_well_number IS NOT NULL AND reporting_year IS NOT NULL

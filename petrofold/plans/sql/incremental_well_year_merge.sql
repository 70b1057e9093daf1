-- Equals the well-years rebuilt from the whole input.
SELECT * FROM dedup_well_years

-- Equals the well dimension rebuilt from the whole input.
SELECT * FROM build_dim_well

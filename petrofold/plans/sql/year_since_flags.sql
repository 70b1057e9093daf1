-- Years from 2001 on.
SELECT year_sk, year_sk >= 2001 AS is_2001_plus FROM build_dim_year

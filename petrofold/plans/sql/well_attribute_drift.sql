-- Wells whose county, name or type varies over the years.
SELECT * FROM (
  SELECT api_well_number,
    CAST(count(DISTINCT county) AS BIGINT) AS county_values,
    CAST(count(DISTINCT well_name) AS BIGINT) AS name_values,
    CAST(count(DISTINCT well_type_code) AS BIGINT) AS type_values
  FROM _well_years GROUP BY api_well_number
) WHERE county_values > 1 OR name_values > 1 OR type_values > 1

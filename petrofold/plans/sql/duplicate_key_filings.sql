-- Every cleaned row whose well-year occurs in two or more rows.
SELECT source_file, line_no, api_well_number, reporting_year, key_rows FROM (
  SELECT source_file, line_no, api_well_number, reporting_year,
    CAST(count(*) OVER (PARTITION BY api_well_number, reporting_year) AS BIGINT) AS key_rows
  FROM _clean_rows
) WHERE key_rows > 1

-- Negative months or volumes, one row per row and column.
SELECT source_file, line_no, column_name, value FROM (
  SELECT source_file, line_no, 'months_in_production' AS column_name, months_in_production AS value FROM _clean_rows
  UNION ALL SELECT source_file, line_no, 'gas_produced_mcf', gas_produced_mcf FROM _clean_rows
  UNION ALL SELECT source_file, line_no, 'water_produced_bbl', water_produced_bbl FROM _clean_rows
  UNION ALL SELECT source_file, line_no, 'oil_produced_bbl', oil_produced_bbl FROM _clean_rows
) WHERE value < 0

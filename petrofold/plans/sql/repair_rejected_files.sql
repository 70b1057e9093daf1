-- Rows without a well number or year, repaired from other reports.
WITH numbers AS (
  SELECT county, ltrim(api_hole_number, '0') AS hole, sidetrack_code, completion_code, min(api_well_number) AS number
  FROM _clean_rows
  WHERE api_well_number <> '' AND county <> '' AND api_hole_number <> '' AND sidetrack_code <> '' AND completion_code <> ''
  GROUP BY ALL HAVING count(DISTINCT api_well_number) = 1
), counted AS (
  SELECT source_file, CAST(round(reporting_year) AS BIGINT) AS year, count(*) AS n FROM _clean_rows WHERE reporting_year IS NOT NULL GROUP BY ALL
), years AS (
  SELECT source_file, min(year) AS year
  FROM (SELECT *, max(n) OVER (PARTITION BY source_file) AS most FROM counted) WHERE n = most
  GROUP BY source_file HAVING count(*) = 1
), mended AS (
  SELECT r.source_file, r.line_no, r.negative, r.null_key, coalesce(r.api_well_number, n.number) AS api_well_number,
    coalesce(CAST(round(r.reporting_year) AS BIGINT), y.year) AS reporting_year
  FROM _file_flags r
  LEFT JOIN numbers n ON r.county = n.county AND r.api_hole_number <> '' AND ltrim(r.api_hole_number, '0') = n.hole
    AND r.sidetrack_code = n.sidetrack_code AND r.completion_code = n.completion_code
  LEFT JOIN years y ON y.source_file = r.source_file
), judged AS (
  SELECT *, bool_and(api_well_number IS NOT NULL AND reporting_year IS NOT NULL AND negative = 0) OVER (PARTITION BY source_file) AS file_accepted FROM mended
)
SELECT source_file, line_no, api_well_number, reporting_year, file_accepted FROM judged WHERE null_key = 1

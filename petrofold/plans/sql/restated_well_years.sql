-- Well-years in two or more accepted files: oil in the first and the last file.
WITH r AS (
  SELECT api_well_number, CAST(round(reporting_year) AS BIGINT) AS reporting_year, source_file, received_at,
    coalesce(oil_produced_bbl, 0) AS oil
  FROM _accepted_rows WHERE api_well_number IS NOT NULL AND reporting_year IS NOT NULL
),
pf AS (
  SELECT api_well_number, reporting_year, source_file, min(received_at) AS received_at, sum(oil) AS oil
  FROM r GROUP BY 1, 2, 3
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY api_well_number, reporting_year ORDER BY received_at, source_file) AS a,
    row_number() OVER (PARTITION BY api_well_number, reporting_year ORDER BY received_at DESC, source_file DESC) AS b,
    count(*) OVER (PARTITION BY api_well_number, reporting_year) AS files
  FROM pf
)
SELECT api_well_number, reporting_year, CAST(max(files) AS BIGINT) AS files, min(received_at) AS first_received,
  max(received_at) AS last_received, max(CASE WHEN a = 1 THEN oil END) AS oil_first, max(CASE WHEN b = 1 THEN oil END) AS oil_last
FROM ranked WHERE files >= 2 GROUP BY 1, 2

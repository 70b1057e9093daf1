-- Every pair of located wells, by the haversine formula.
WITH form AS (
  SELECT '[\s\x0b\x1c-\x1f\x{85}\p{Z}]*' AS gap, '([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))' AS number
),
written AS (
  SELECT api_well_number, new_georeferenced_column AS place,
    '^' || gap || '(?i:point)' || gap || '\(' || gap || number || '[\s\x0b\x1c-\x1f\x{85}\p{Z}]+' || number || gap || '\)' || gap || '$' AS point,
    '^' || gap || '\(' || gap || number || gap || ',' || gap || number || gap || '\)' || gap || '$' AS pair
  FROM build_dim_well, form
),
located AS (
  SELECT api_well_number AS well,
    TRY_CAST(coalesce(nullif(regexp_extract(place, point, 2), ''), regexp_extract(place, pair, 1)) AS DOUBLE) AS lat,
    TRY_CAST(coalesce(nullif(regexp_extract(place, point, 1), ''), regexp_extract(place, pair, 2)) AS DOUBLE) AS lon
  FROM written
),
wells AS (SELECT * FROM located WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180),
apart AS (
  SELECT a.well, b.well AS other, 2 * 6371.0088 * asin(least(1, sqrt(
    sin(radians(a.lat - b.lat) / 2) ** 2 + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(a.lon - b.lon) / 2) ** 2))) AS km
  FROM wells a JOIN wells b ON a.well <> b.well
),
nearest AS (SELECT *, min(km) OVER (PARTITION BY well) AS least_km FROM apart)
SELECT w.well AS api_well_number, any_value(w.lat) AS latitude, any_value(w.lon) AS longitude,
  min(n.other) AS nearest_well, min(n.km) AS distance_km
FROM wells w LEFT JOIN nearest n ON n.well = w.well AND n.km <= n.least_km + 1e-6
GROUP BY w.well

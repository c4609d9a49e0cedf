-- clean_weather: reference query in DuckDB SQL over the raw tables as views.
WITH weather_t AS (
  SELECT *, trim(tm) AS st, coalesce(trim(rnQcflg), '') AS fl, coalesce(trim(rn), '') AS rt FROM asos_hourly
), weather AS (
  SELECT q_stn AS stn,
    CAST(CAST(substr(st, 1, 10) AS DATE) AS TIMESTAMP) + to_hours(CAST(substr(st, 12, 2) AS INT)) + to_minutes(CAST(substr(st, 15, 2) AS INT)) AS ts,
    CAST((CAST(substr(st, 1, 10) AS DATE) - DATE '2006-01-01') * 24 + CAST(substr(st, 12, 2) AS INT) AS INT) AS hidx,
    CASE WHEN fl = '9' THEN NULL WHEN rt = '' AND fl = '' THEN 0.0 ELSE CASE WHEN regexp_full_match(replace(trim(rn), ',', ''), '-?[0-9]+(\.[0-9]+)?') THEN CAST(replace(trim(rn), ',', '') AS DOUBLE) END END AS rain_mm,
    CASE WHEN regexp_full_match(replace(trim(ta), ',', ''), '-?[0-9]+(\.[0-9]+)?') THEN CAST(replace(trim(ta), ',', '') AS DOUBLE) END AS temp_c, CASE WHEN regexp_full_match(replace(trim(hm), ',', ''), '-?[0-9]+(\.[0-9]+)?') THEN CAST(replace(trim(hm), ',', '') AS DOUBLE) END AS humidity, CASE WHEN regexp_full_match(replace(trim(ws), ',', ''), '-?[0-9]+(\.[0-9]+)?') THEN CAST(replace(trim(ws), ',', '') AS DOUBLE) END AS wind_ms, CASE WHEN regexp_full_match(replace(trim(dsnw), ',', ''), '-?[0-9]+(\.[0-9]+)?') THEN CAST(replace(trim(dsnw), ',', '') AS DOUBLE) END AS snow_cm,
    CASE WHEN regexp_full_match(replace(trim(ts), ',', ''), '-?[0-9]+(\.[0-9]+)?') THEN CAST(replace(trim(ts), ',', '') AS DOUBLE) END AS ground_temp_c,
    fl = '9' AS rain_missing, fl <> '9' AND rt = '' AND fl = '' AS rain_blank_zero,
    CAST(year(CAST(substr(st, 1, 10) AS DATE)) AS INT) AS year
  FROM weather_t
  WHERE regexp_full_match(st, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-5][0-9]')
    AND TRY_CAST(substr(st, 1, 10) AS DATE) IS NOT NULL AND CAST(substr(st, 12, 2) AS INT) <= 23
) SELECT * FROM weather

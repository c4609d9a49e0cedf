-- clean_gauges: reference query in DuckDB SQL over the raw tables as views.
WITH tests AS (
  SELECT DISTINCT 'rain' AS kind, trim(excllncobsrvtcode) AS code FROM stations_rain WHERE contains(obsrvtNm, '시험')
  UNION
  SELECT DISTINCT 'river' AS kind, trim(walobsrvtcode) AS code FROM stations_level WHERE contains(obsrvtNm, '시험')
), gauge_rows AS (
  SELECT 'rain' AS kind, q_damcode, q_stn, q_from, q_to, obsrdt, hourrf AS v1, acmtlrf AS v2, no FROM rain_hourly
  UNION ALL
  SELECT 'river' AS kind, q_damcode, q_stn, q_from, q_to, obsrdt, hourwal AS v1, flux AS v2, no FROM level_hourly
), kept AS (
  SELECT r.* FROM gauge_rows r
  WHERE NOT EXISTS (SELECT 1 FROM tests t WHERE t.kind = r.kind AND t.code = trim(r.q_stn))
), gauge_t AS (
  SELECT *, trim(obsrdt) AS st FROM kept
), gauge_n AS (
  SELECT kind, q_damcode AS damcode, q_stn AS stn,
    CAST(TRY_CAST(substr(st, 1, 10) AS DATE) AS TIMESTAMP) + to_hours(CAST(substr(st, 12, 2) AS INT)) AS ts,
    CAST((TRY_CAST(substr(st, 1, 10) AS DATE) - DATE '2006-01-01') * 24 + CAST(substr(st, 12, 2) AS INT) AS INT) AS hidx,
    CAST(substr(st, 12, 2) AS INT) = 24 AS fix_hour24,
    CASE WHEN regexp_full_match(replace(trim(v1), ',', ''), '-?[0-9]+(\.[0-9]+)?') THEN CAST(replace(trim(v1), ',', '') AS DOUBLE) END AS m1, CASE WHEN regexp_full_match(replace(trim(v2), ',', ''), '-?[0-9]+(\.[0-9]+)?') THEN CAST(replace(trim(v2), ',', '') AS DOUBLE) END AS m2,
    (coalesce(contains(v1, ','), false) OR coalesce(contains(v2, ','), false)) AS fix_comma
  FROM gauge_t
  WHERE regexp_full_match(st, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:00')
    AND TRY_CAST(substr(st, 1, 10) AS DATE) IS NOT NULL AND CAST(substr(st, 12, 2) AS INT) <= 24
), gauge_r AS (
  SELECT *,
    row_number() OVER (PARTITION BY kind, damcode, stn, ts ORDER BY m1 DESC NULLS LAST, m2 DESC NULLS LAST) AS rn,
    bool_or(fix_hour24) OVER (PARTITION BY kind, damcode, stn, ts, m1, m2) AS any_h24,
    bool_or(fix_comma) OVER (PARTITION BY kind, damcode, stn, ts, m1, m2) AS any_comma
  FROM gauge_n
), gauges AS (
  SELECT kind, damcode, stn, ts, hidx,
    CASE WHEN kind = 'rain' THEN m1 END AS rain_mm,
    CASE WHEN kind = 'rain' THEN m2 END AS cum_mm,
    CASE WHEN kind = 'river' THEN m1 END AS level_m,
    CASE WHEN kind = 'river' THEN m2 END AS flow,
    any_h24 AS fix_hour24, any_comma AS fix_comma, CAST(year(ts) AS INT) AS year
  FROM gauge_r WHERE rn = 1
) SELECT * FROM gauges

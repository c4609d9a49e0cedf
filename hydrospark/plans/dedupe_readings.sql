-- dedupe_readings: reference query in DuckDB SQL over the raw tables as views.
WITH site_s AS (
  SELECT q_damcode, q_from, q_to, obsrdt, trim(obsrdt) AS st,
    inflowqy, totdcwtrqy, rsvwtqy, rsvwtrt, lowlevel, rf
  FROM dam_hourly
), site_t AS (
  SELECT *, CAST(substr(st, 7, 2) AS INT) AS hh,
    TRY_CAST(substr(q_from, 1, 4) || '-' || substr(st, 1, 5) AS DATE) AS d
  FROM site_s WHERE regexp_full_match(st, '[0-9]{2}-[0-9]{2} [0-9]{2}시')
), site_n AS (
  SELECT q_damcode AS damcode, obsrdt,
    CAST(d AS TIMESTAMP) + to_hours(hh) AS ts,
    CAST((d - DATE '2006-01-01') * 24 + hh AS INT) AS hidx,
    hh = 24 AS fix_hour24,
    CASE WHEN regexp_full_match(replace(trim(inflowqy), ',', ''), '-?[0-9]+(\.[0-9]+)?') THEN CAST(replace(trim(inflowqy), ',', '') AS DOUBLE) END AS inflow, CASE WHEN regexp_full_match(replace(trim(totdcwtrqy), ',', ''), '-?[0-9]+(\.[0-9]+)?') THEN CAST(replace(trim(totdcwtrqy), ',', '') AS DOUBLE) END AS outflow, CASE WHEN regexp_full_match(replace(trim(rsvwtqy), ',', ''), '-?[0-9]+(\.[0-9]+)?') THEN CAST(replace(trim(rsvwtqy), ',', '') AS DOUBLE) END AS storage, CASE WHEN regexp_full_match(replace(trim(rsvwtrt), ',', ''), '-?[0-9]+(\.[0-9]+)?') THEN CAST(replace(trim(rsvwtrt), ',', '') AS DOUBLE) END AS storage_pct, CASE WHEN regexp_full_match(replace(trim(lowlevel), ',', ''), '-?[0-9]+(\.[0-9]+)?') THEN CAST(replace(trim(lowlevel), ',', '') AS DOUBLE) END AS level_m, CASE WHEN regexp_full_match(replace(trim(rf), ',', ''), '-?[0-9]+(\.[0-9]+)?') THEN CAST(replace(trim(rf), ',', '') AS DOUBLE) END AS rain_mm,
    (coalesce(contains(inflowqy, ','), false) OR coalesce(contains(totdcwtrqy, ','), false) OR coalesce(contains(rsvwtqy, ','), false) OR coalesce(contains(rsvwtrt, ','), false) OR coalesce(contains(lowlevel, ','), false) OR coalesce(contains(rf, ','), false)) AS fix_comma
  FROM site_t WHERE d IS NOT NULL AND hh <= 24
), site_r AS (
  SELECT *,
    row_number() OVER (PARTITION BY damcode, ts ORDER BY inflow DESC NULLS LAST, outflow DESC NULLS LAST, storage DESC NULLS LAST, storage_pct DESC NULLS LAST, level_m DESC NULLS LAST, rain_mm DESC NULLS LAST) AS rn,
    bool_or(fix_hour24) OVER (PARTITION BY damcode, ts, inflow, outflow, storage, storage_pct, level_m, rain_mm) AS any_h24,
    bool_or(fix_comma) OVER (PARTITION BY damcode, ts, inflow, outflow, storage, storage_pct, level_m, rain_mm) AS any_comma
  FROM site_n
), site_d AS (
  SELECT damcode, ts, hidx, inflow, outflow, storage, storage_pct, level_m, rain_mm, coalesce(inflow <= 0, false) AS inflow_le0,
    any_h24 AS fix_hour24, any_comma AS fix_comma
  FROM site_r WHERE rn = 1
) SELECT damcode, ts, hidx, inflow, outflow, storage, storage_pct, level_m, rain_mm, inflow_le0, fix_hour24, fix_comma FROM site_d

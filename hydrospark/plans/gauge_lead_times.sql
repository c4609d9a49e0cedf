-- gauge_lead_times: reference query in DuckDB SQL over the raw tables as views.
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
), site_q AS (
  SELECT damcode, quantile_cont(inflow, 0.999) FILTER (WHERE inflow > 0) AS q FROM site_d GROUP BY damcode
), site_p AS (
  SELECT site_d.*, site_q.q,
    coalesce(lag(inflow) OVER w, 0) AS pv, coalesce(lead(inflow) OVER w, 0) AS nv
  FROM site_d JOIN site_q USING (damcode)
  WINDOW w AS (PARTITION BY damcode ORDER BY ts)
), site_m AS (
  SELECT *, coalesce(q IS NOT NULL AND inflow > 10 * q AND inflow > 10 * greatest(pv, nv), false) AS inflow_outlier
  FROM site_p
), site_b AS (
  SELECT damcode, min(hidx) AS lo, max(hidx) AS hi FROM site_m GROUP BY damcode
), site_g AS (
  SELECT damcode, unnest(generate_series(lo, hi)) AS hidx FROM site_b
), grid AS (
  SELECT g.damcode, TIMESTAMP '2006-01-01 00:00:00' + to_hours(g.hidx) AS ts, CAST(g.hidx AS INT) AS hidx,
    CASE WHEN NOT m.inflow_outlier THEN m.inflow END AS inflow,
    m.inflow AS inflow_raw, m.outflow, m.storage, m.storage_pct, m.level_m, m.rain_mm,
    coalesce(m.inflow <= 0, false) AS inflow_le0,
    coalesce(m.inflow_outlier, false) AS inflow_outlier,
    m.damcode IS NULL AS is_gap,
    coalesce(m.fix_hour24, false) AS fix_hour24,
    coalesce(m.fix_comma, false) AS fix_comma,
    CAST(year(TIMESTAMP '2006-01-01 00:00:00' + to_hours(g.hidx)) AS INT) AS year
  FROM site_g g LEFT JOIN site_m m ON g.damcode = m.damcode AND g.hidx = m.hidx
), tests AS (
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
), river AS (
  SELECT damcode, stn, hidx, level_m FROM gauges WHERE kind = 'river' AND damcode IN (SELECT damcode FROM grid)
), shifted AS (
  SELECT r.damcode, r.stn, g.hidx - r.hidx AS k, round(corr(r.level_m, g.inflow), 6) AS r, count(*) AS n
  FROM river r JOIN grid g ON g.damcode = r.damcode AND g.hidx BETWEEN r.hidx AND r.hidx + 48
  WHERE r.level_m IS NOT NULL AND g.inflow > 0
  GROUP BY ALL HAVING count(*) >= 100 AND min(r.level_m) < max(r.level_m) AND min(g.inflow) < max(g.inflow)
), best AS (
  SELECT *, row_number() OVER (PARTITION BY damcode, stn ORDER BY r DESC, k) AS place FROM shifted
)
SELECT s.damcode, s.stn, b.k AS lead_hours, b.r, coalesce(b.n, 0) AS hours
FROM (SELECT DISTINCT damcode, stn FROM river) s LEFT JOIN best b ON b.damcode = s.damcode AND b.stn = s.stn AND b.place = 1

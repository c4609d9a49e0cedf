-- baseline_backtest: reference query in DuckDB SQL over the raw tables as views.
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
), p AS (
  SELECT damcode, ts, CAST(year(ts) AS INT) AS year, inflow AS now,
    lag(inflow, 1) OVER w AS m1, lag(inflow, 2) OVER w AS m2, lead(inflow, 6) OVER w AS actual
  FROM grid WINDOW w AS (PARTITION BY damcode ORDER BY ts)
), q AS (
  SELECT damcode, year, now AS persistence, (now + m1 + m2) / 3.0 AS mean3, actual,
    actual >= quantile_cont(actual, 0.9) OVER (PARTITION BY damcode) AS high
  FROM p WHERE now IS NOT NULL AND m1 IS NOT NULL AND m2 IS NOT NULL AND actual IS NOT NULL
), s AS (
  SELECT damcode, 'all' AS scope, CAST(NULL AS INT) AS year, persistence, mean3, actual FROM q
  UNION ALL SELECT damcode, 'year', year, persistence, mean3, actual FROM q
  UNION ALL SELECT damcode, 'high_water', NULL, persistence, mean3, actual FROM q WHERE high
)
SELECT damcode, 6 AS horizon_h, scope, year, count(*) AS n, avg(abs(actual - persistence)) AS mae_persist,
  avg(abs(actual - mean3)) AS mae_mean3,
  CASE WHEN avg(abs(actual - persistence)) <> 0 THEN 100 * (1 - avg(abs(actual - mean3)) / avg(abs(actual - persistence))) END AS improve_pct
FROM s GROUP BY damcode, scope, year

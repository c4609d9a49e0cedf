-- cross_correlation_lag: reference query in DuckDB SQL over the raw tables as views.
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
), wet AS (
  SELECT damcode, hidx, rain_mm, CASE WHEN hidx - lag(hidx) OVER (PARTITION BY damcode ORDER BY hidx) <= 6 THEN 0 ELSE 1 END AS nw
  FROM grid WHERE rain_mm > 0
), sess AS (
  SELECT *, sum(nw) OVER (PARTITION BY damcode ORDER BY hidx ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ev FROM wet
), sess2 AS (
  SELECT *, max(rain_mm) OVER (PARTITION BY damcode, ev) AS mx FROM sess
), events AS (
  SELECT damcode, min(hidx) AS start_hidx, max(hidx) AS end_hidx, sum(rain_mm) AS total_mm,
    min(hidx) FILTER (WHERE rain_mm = mx) AS peak_hidx, sum(rain_mm * hidx) / sum(rain_mm) AS centroid
  FROM sess2 GROUP BY damcode, ev HAVING sum(rain_mm) >= 30
), sm AS (
  SELECT damcode, hidx, avg(CASE WHEN inflow > 0 THEN inflow END) OVER (PARTITION BY damcode ORDER BY hidx ROWS BETWEEN 1 PRECEDING AND 1 FOLLOWING) AS sm
  FROM grid
), win AS (
  SELECT e.*, s.hidx, s.sm FROM events e JOIN sm s ON s.damcode = e.damcode
    AND s.hidx BETWEEN e.start_hidx - 24 AND e.end_hidx + 72
), pk AS (
  SELECT damcode, start_hidx, peak_hidx, centroid, total_mm,
    max(sm) FILTER (WHERE hidx >= start_hidx) AS peak_inflow,
    quantile_cont(sm, 0.5) FILTER (WHERE hidx < start_hidx) AS base_inflow
  FROM win GROUP BY damcode, start_hidx, peak_hidx, centroid, total_mm
), pk2 AS (
  SELECT p.*, (SELECT min(w.hidx) FROM win w WHERE w.damcode = p.damcode AND w.start_hidx = p.start_hidx
      AND w.hidx >= w.start_hidx AND w.sm = p.peak_inflow) AS inflow_peak
  FROM pk p
), lags AS (
  SELECT damcode, peak_hidx AS rain_peak, CAST(inflow_peak AS INT) AS inflow_peak, CAST(inflow_peak - peak_hidx AS INT) AS lag_h,
    inflow_peak - centroid AS lag_centroid_h, total_mm AS rain_total, peak_inflow, base_inflow
  FROM pk2
  WHERE base_inflow IS NOT NULL AND peak_inflow IS NOT NULL AND peak_inflow >= 1.5 * base_inflow
    AND peak_inflow - base_inflow >= 5 AND inflow_peak - peak_hidx >= 0
), summary AS (
  SELECT damcode, count(*) AS events, quantile_cont(lag_h, 0.5) AS lag_median, quantile_cont(lag_h, 0.25) AS lag_q25,
    quantile_cont(lag_h, 0.75) AS lag_q75, quantile_cont(lag_centroid_h, 0.5) AS centroid_median, 1 AS sites
  FROM lags GROUP BY damcode HAVING count(*) >= 5
), xs0 AS (
  SELECT g.damcode, g.ts, coalesce(g.rain_mm, 0) AS x, CASE WHEN g.inflow > 0 THEN g.inflow END AS v
  FROM grid g WHERE month(g.ts) BETWEEN 6 AND 9 AND g.damcode IN (SELECT damcode FROM summary)
), xs1 AS (
  SELECT *, row_number() OVER (PARTITION BY damcode ORDER BY ts) AS pos FROM xs0
), xs2 AS (
  SELECT *,
    last_value(v IGNORE NULLS) OVER (PARTITION BY damcode ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pv,
    last_value(CASE WHEN v IS NOT NULL THEN pos END IGNORE NULLS) OVER (PARTITION BY damcode ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pp,
    first_value(v IGNORE NULLS) OVER (PARTITION BY damcode ORDER BY ts ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS nv,
    first_value(CASE WHEN v IS NOT NULL THEN pos END IGNORE NULLS) OVER (PARTITION BY damcode ORDER BY ts ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS np
  FROM xs1
), xs AS (
  SELECT damcode, pos, x, coalesce(CASE WHEN v IS NOT NULL THEN v WHEN pp IS NULL OR pos - pp > 6 THEN NULL
    WHEN np IS NULL THEN pv ELSE pv + (nv - pv) * (pos - pp) / (np - pp) END, 0) AS y FROM xs2
), pairs AS (
  SELECT a.damcode, k.k, a.x, b.y FROM xs a CROSS JOIN range(0, 49) k(k)
  JOIN xs b ON b.damcode = a.damcode AND b.pos = a.pos + k.k
), st AS (
  SELECT damcode, k, covar_pop(x, y) AS c, stddev_pop(x) AS sx, stddev_pop(y) AS sy FROM pairs GROUP BY damcode, k
), r AS (
  SELECT damcode, k, CASE WHEN sx = 0 OR sy = 0 THEN -1.0 ELSE c / (sx * sy) END AS r FROM st
), xcorr AS (
  SELECT damcode, CAST(k AS INT) AS xcorr_lag, r AS xcorr FROM (
    SELECT *, row_number() OVER (PARTITION BY damcode ORDER BY r DESC, k) AS rn FROM r) WHERE rn = 1
) SELECT * FROM xcorr

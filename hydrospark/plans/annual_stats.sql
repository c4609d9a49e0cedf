-- annual_stats: reference query in DuckDB SQL over the raw tables as views.
WITH daily_n AS (
  SELECT q_damcode AS damcode,
    CASE WHEN regexp_full_match(trim(obsryymtde), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(trim(obsryymtde) AS DATE) END AS day,
    CASE WHEN regexp_full_match(replace(trim(inflowqy), ',', ''), '-?[0-9]+(\.[0-9]+)?') THEN CAST(replace(trim(inflowqy), ',', '') AS DOUBLE) END AS inflow, CASE WHEN regexp_full_match(replace(trim(totdcwtrqy), ',', ''), '-?[0-9]+(\.[0-9]+)?') THEN CAST(replace(trim(totdcwtrqy), ',', '') AS DOUBLE) END AS outflow, CASE WHEN regexp_full_match(replace(trim(rsvwtqy), ',', ''), '-?[0-9]+(\.[0-9]+)?') THEN CAST(replace(trim(rsvwtqy), ',', '') AS DOUBLE) END AS storage, CASE WHEN regexp_full_match(replace(trim(rsvwtrt), ',', ''), '-?[0-9]+(\.[0-9]+)?') THEN CAST(replace(trim(rsvwtrt), ',', '') AS DOUBLE) END AS storage_pct, CASE WHEN regexp_full_match(replace(trim(lowlevel), ',', ''), '-?[0-9]+(\.[0-9]+)?') THEN CAST(replace(trim(lowlevel), ',', '') AS DOUBLE) END AS level_m, CASE WHEN regexp_full_match(replace(trim(prcptqy), ',', ''), '-?[0-9]+(\.[0-9]+)?') THEN CAST(replace(trim(prcptqy), ',', '') AS DOUBLE) END AS rain_mm,
    (coalesce(contains(inflowqy, ','), false) OR coalesce(contains(totdcwtrqy, ','), false) OR coalesce(contains(rsvwtqy, ','), false) OR coalesce(contains(rsvwtrt, ','), false) OR coalesce(contains(lowlevel, ','), false) OR coalesce(contains(prcptqy, ','), false)) AS fix_comma
  FROM dam_daily
), daily_r AS (
  SELECT *,
    row_number() OVER (PARTITION BY damcode, day ORDER BY inflow DESC NULLS LAST, outflow DESC NULLS LAST, storage DESC NULLS LAST, storage_pct DESC NULLS LAST, level_m DESC NULLS LAST, rain_mm DESC NULLS LAST) AS rn,
    bool_or(fix_comma) OVER (PARTITION BY damcode, day, inflow, outflow, storage, storage_pct, level_m, rain_mm) AS any_comma
  FROM daily_n WHERE day IS NOT NULL
), daily AS (
  SELECT damcode, day, inflow, outflow, storage, storage_pct, level_m, rain_mm, coalesce(inflow <= 0, false) AS inflow_le0, any_comma AS fix_comma,
    CAST(year(day) AS INT) AS year
  FROM daily_r WHERE rn = 1
)
SELECT damcode, year, count(*) AS days, coalesce(sum(rain_mm), 0) AS rain_total, max(inflow) AS max_inflow,
  count_if(rain_mm >= 50) AS heavy_days
FROM daily GROUP BY damcode, year HAVING count(*) >= 330

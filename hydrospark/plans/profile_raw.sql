-- profile_raw: reference query in DuckDB SQL over the raw tables as views.
WITH latest AS (
  SELECT dataset, name, rows FROM (
    SELECT *, row_number() OVER (PARTITION BY dataset, name ORDER BY t DESC, coalesce(complete, false) DESC, rows DESC NULLS LAST) AS rn
    FROM manifest WHERE edge_added IS NULL) WHERE rn = 1
), expected AS (SELECT dataset, sum(rows) AS n FROM latest GROUP BY dataset) SELECT 'dam_hourly' AS feed, count(*) AS rows, count(obsrdt) AS stamp_rows, count(q_damcode) AS key_rows, coalesce((SELECT n FROM expected WHERE dataset = 'dam_hourly'), 0) AS expected_rows, count_if(contains(inflowqy, ',')) + count_if(contains(totdcwtrqy, ',')) + count_if(contains(rsvwtqy, ',')) + count_if(contains(rsvwtrt, ',')) + count_if(contains(lowlevel, ',')) + count_if(contains(rf, ',')) AS comma_values, count_if(contains(obsrdt, '24시') OR contains(obsrdt, ' 24:00')) AS hour24_rows, count_if(CASE WHEN regexp_full_match(replace(trim(inflowqy), ',', ''), '-?[0-9]+(\.[0-9]+)?') THEN CAST(replace(trim(inflowqy), ',', '') AS DOUBLE) END <= 0) AS le0_rows FROM dam_hourly
UNION ALL
SELECT 'dam_daily' AS feed, count(*) AS rows, count(obsryymtde) AS stamp_rows, count(q_damcode) AS key_rows, coalesce((SELECT n FROM expected WHERE dataset = 'dam_daily'), 0) AS expected_rows, count_if(contains(inflowqy, ',')) + count_if(contains(totdcwtrqy, ',')) + count_if(contains(rsvwtqy, ',')) + count_if(contains(rsvwtrt, ',')) + count_if(contains(lowlevel, ',')) + count_if(contains(prcptqy, ',')) AS comma_values, count_if(contains(obsryymtde, '24시') OR contains(obsryymtde, ' 24:00')) AS hour24_rows, count_if(CASE WHEN regexp_full_match(replace(trim(inflowqy), ',', ''), '-?[0-9]+(\.[0-9]+)?') THEN CAST(replace(trim(inflowqy), ',', '') AS DOUBLE) END <= 0) AS le0_rows FROM dam_daily
UNION ALL
SELECT 'rain_hourly' AS feed, count(*) AS rows, count(obsrdt) AS stamp_rows, count(q_damcode) AS key_rows, coalesce((SELECT n FROM expected WHERE dataset = 'rain_hourly'), 0) AS expected_rows, count_if(contains(hourrf, ',')) + count_if(contains(acmtlrf, ',')) AS comma_values, count_if(contains(obsrdt, '24시') OR contains(obsrdt, ' 24:00')) AS hour24_rows, CAST(NULL AS BIGINT) AS le0_rows FROM rain_hourly
UNION ALL
SELECT 'level_hourly' AS feed, count(*) AS rows, count(obsrdt) AS stamp_rows, count(q_damcode) AS key_rows, coalesce((SELECT n FROM expected WHERE dataset = 'level_hourly'), 0) AS expected_rows, count_if(contains(hourwal, ',')) + count_if(contains(flux, ',')) AS comma_values, count_if(contains(obsrdt, '24시') OR contains(obsrdt, ' 24:00')) AS hour24_rows, CAST(NULL AS BIGINT) AS le0_rows FROM level_hourly
UNION ALL
SELECT 'asos_hourly' AS feed, count(*) AS rows, count(tm) AS stamp_rows, count(q_stn) AS key_rows, CAST(NULL AS BIGINT) AS expected_rows, count_if(contains(ta, ',')) + count_if(contains(rn, ',')) + count_if(contains(ws, ',')) + count_if(contains(hm, ',')) + count_if(contains(dsnw, ',')) + count_if(contains(ts, ',')) AS comma_values, count_if(contains(tm, '24시') OR contains(tm, ' 24:00')) AS hour24_rows, CAST(NULL AS BIGINT) AS le0_rows FROM asos_hourly

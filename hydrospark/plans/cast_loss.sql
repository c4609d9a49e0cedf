-- cast_loss: reference query in DuckDB SQL over the raw tables as views.
SELECT 'dam_hourly' AS feed, 'inflowqy' AS "column", count(inflowqy) AS non_null, count_if(inflowqy IS NOT NULL AND NOT regexp_full_match(trim(inflowqy), '-?[0-9]+(\.[0-9]+)?')) AS lost, count_if(contains(inflowqy, ',')) AS with_comma FROM dam_hourly
UNION ALL
SELECT 'dam_hourly' AS feed, 'totdcwtrqy' AS "column", count(totdcwtrqy) AS non_null, count_if(totdcwtrqy IS NOT NULL AND NOT regexp_full_match(trim(totdcwtrqy), '-?[0-9]+(\.[0-9]+)?')) AS lost, count_if(contains(totdcwtrqy, ',')) AS with_comma FROM dam_hourly
UNION ALL
SELECT 'dam_hourly' AS feed, 'rsvwtqy' AS "column", count(rsvwtqy) AS non_null, count_if(rsvwtqy IS NOT NULL AND NOT regexp_full_match(trim(rsvwtqy), '-?[0-9]+(\.[0-9]+)?')) AS lost, count_if(contains(rsvwtqy, ',')) AS with_comma FROM dam_hourly
UNION ALL
SELECT 'dam_hourly' AS feed, 'rsvwtrt' AS "column", count(rsvwtrt) AS non_null, count_if(rsvwtrt IS NOT NULL AND NOT regexp_full_match(trim(rsvwtrt), '-?[0-9]+(\.[0-9]+)?')) AS lost, count_if(contains(rsvwtrt, ',')) AS with_comma FROM dam_hourly
UNION ALL
SELECT 'dam_hourly' AS feed, 'lowlevel' AS "column", count(lowlevel) AS non_null, count_if(lowlevel IS NOT NULL AND NOT regexp_full_match(trim(lowlevel), '-?[0-9]+(\.[0-9]+)?')) AS lost, count_if(contains(lowlevel, ',')) AS with_comma FROM dam_hourly
UNION ALL
SELECT 'dam_hourly' AS feed, 'rf' AS "column", count(rf) AS non_null, count_if(rf IS NOT NULL AND NOT regexp_full_match(trim(rf), '-?[0-9]+(\.[0-9]+)?')) AS lost, count_if(contains(rf, ',')) AS with_comma FROM dam_hourly
UNION ALL
SELECT 'dam_daily' AS feed, 'inflowqy' AS "column", count(inflowqy) AS non_null, count_if(inflowqy IS NOT NULL AND NOT regexp_full_match(trim(inflowqy), '-?[0-9]+(\.[0-9]+)?')) AS lost, count_if(contains(inflowqy, ',')) AS with_comma FROM dam_daily
UNION ALL
SELECT 'dam_daily' AS feed, 'totdcwtrqy' AS "column", count(totdcwtrqy) AS non_null, count_if(totdcwtrqy IS NOT NULL AND NOT regexp_full_match(trim(totdcwtrqy), '-?[0-9]+(\.[0-9]+)?')) AS lost, count_if(contains(totdcwtrqy, ',')) AS with_comma FROM dam_daily
UNION ALL
SELECT 'dam_daily' AS feed, 'rsvwtqy' AS "column", count(rsvwtqy) AS non_null, count_if(rsvwtqy IS NOT NULL AND NOT regexp_full_match(trim(rsvwtqy), '-?[0-9]+(\.[0-9]+)?')) AS lost, count_if(contains(rsvwtqy, ',')) AS with_comma FROM dam_daily
UNION ALL
SELECT 'dam_daily' AS feed, 'rsvwtrt' AS "column", count(rsvwtrt) AS non_null, count_if(rsvwtrt IS NOT NULL AND NOT regexp_full_match(trim(rsvwtrt), '-?[0-9]+(\.[0-9]+)?')) AS lost, count_if(contains(rsvwtrt, ',')) AS with_comma FROM dam_daily
UNION ALL
SELECT 'dam_daily' AS feed, 'lowlevel' AS "column", count(lowlevel) AS non_null, count_if(lowlevel IS NOT NULL AND NOT regexp_full_match(trim(lowlevel), '-?[0-9]+(\.[0-9]+)?')) AS lost, count_if(contains(lowlevel, ',')) AS with_comma FROM dam_daily
UNION ALL
SELECT 'dam_daily' AS feed, 'prcptqy' AS "column", count(prcptqy) AS non_null, count_if(prcptqy IS NOT NULL AND NOT regexp_full_match(trim(prcptqy), '-?[0-9]+(\.[0-9]+)?')) AS lost, count_if(contains(prcptqy, ',')) AS with_comma FROM dam_daily
UNION ALL
SELECT 'rain_hourly' AS feed, 'hourrf' AS "column", count(hourrf) AS non_null, count_if(hourrf IS NOT NULL AND NOT regexp_full_match(trim(hourrf), '-?[0-9]+(\.[0-9]+)?')) AS lost, count_if(contains(hourrf, ',')) AS with_comma FROM rain_hourly
UNION ALL
SELECT 'rain_hourly' AS feed, 'acmtlrf' AS "column", count(acmtlrf) AS non_null, count_if(acmtlrf IS NOT NULL AND NOT regexp_full_match(trim(acmtlrf), '-?[0-9]+(\.[0-9]+)?')) AS lost, count_if(contains(acmtlrf, ',')) AS with_comma FROM rain_hourly
UNION ALL
SELECT 'level_hourly' AS feed, 'hourwal' AS "column", count(hourwal) AS non_null, count_if(hourwal IS NOT NULL AND NOT regexp_full_match(trim(hourwal), '-?[0-9]+(\.[0-9]+)?')) AS lost, count_if(contains(hourwal, ',')) AS with_comma FROM level_hourly
UNION ALL
SELECT 'level_hourly' AS feed, 'flux' AS "column", count(flux) AS non_null, count_if(flux IS NOT NULL AND NOT regexp_full_match(trim(flux), '-?[0-9]+(\.[0-9]+)?')) AS lost, count_if(contains(flux, ',')) AS with_comma FROM level_hourly
UNION ALL
SELECT 'asos_hourly' AS feed, 'ta' AS "column", count(ta) AS non_null, count_if(ta IS NOT NULL AND NOT regexp_full_match(trim(ta), '-?[0-9]+(\.[0-9]+)?')) AS lost, count_if(contains(ta, ',')) AS with_comma FROM asos_hourly
UNION ALL
SELECT 'asos_hourly' AS feed, 'rn' AS "column", count(rn) AS non_null, count_if(rn IS NOT NULL AND NOT regexp_full_match(trim(rn), '-?[0-9]+(\.[0-9]+)?')) AS lost, count_if(contains(rn, ',')) AS with_comma FROM asos_hourly
UNION ALL
SELECT 'asos_hourly' AS feed, 'ws' AS "column", count(ws) AS non_null, count_if(ws IS NOT NULL AND NOT regexp_full_match(trim(ws), '-?[0-9]+(\.[0-9]+)?')) AS lost, count_if(contains(ws, ',')) AS with_comma FROM asos_hourly
UNION ALL
SELECT 'asos_hourly' AS feed, 'hm' AS "column", count(hm) AS non_null, count_if(hm IS NOT NULL AND NOT regexp_full_match(trim(hm), '-?[0-9]+(\.[0-9]+)?')) AS lost, count_if(contains(hm, ',')) AS with_comma FROM asos_hourly
UNION ALL
SELECT 'asos_hourly' AS feed, 'dsnw' AS "column", count(dsnw) AS non_null, count_if(dsnw IS NOT NULL AND NOT regexp_full_match(trim(dsnw), '-?[0-9]+(\.[0-9]+)?')) AS lost, count_if(contains(dsnw, ',')) AS with_comma FROM asos_hourly
UNION ALL
SELECT 'asos_hourly' AS feed, 'ts' AS "column", count(ts) AS non_null, count_if(ts IS NOT NULL AND NOT regexp_full_match(trim(ts), '-?[0-9]+(\.[0-9]+)?')) AS lost, count_if(contains(ts, ',')) AS with_comma FROM asos_hourly

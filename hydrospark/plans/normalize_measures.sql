-- normalize_measures: reference query in DuckDB SQL over the raw tables as views.
WITH x AS (SELECT 1) SELECT q_damcode, q_from, q_to, obsrdt, CASE WHEN regexp_full_match(replace(trim(inflowqy), ',', ''), '-?[0-9]+(\.[0-9]+)?') THEN CAST(replace(trim(inflowqy), ',', '') AS DOUBLE) END AS inflow, CASE WHEN regexp_full_match(replace(trim(totdcwtrqy), ',', ''), '-?[0-9]+(\.[0-9]+)?') THEN CAST(replace(trim(totdcwtrqy), ',', '') AS DOUBLE) END AS outflow, CASE WHEN regexp_full_match(replace(trim(rsvwtqy), ',', ''), '-?[0-9]+(\.[0-9]+)?') THEN CAST(replace(trim(rsvwtqy), ',', '') AS DOUBLE) END AS storage, CASE WHEN regexp_full_match(replace(trim(rsvwtrt), ',', ''), '-?[0-9]+(\.[0-9]+)?') THEN CAST(replace(trim(rsvwtrt), ',', '') AS DOUBLE) END AS storage_pct, CASE WHEN regexp_full_match(replace(trim(lowlevel), ',', ''), '-?[0-9]+(\.[0-9]+)?') THEN CAST(replace(trim(lowlevel), ',', '') AS DOUBLE) END AS level_m, CASE WHEN regexp_full_match(replace(trim(rf), ',', ''), '-?[0-9]+(\.[0-9]+)?') THEN CAST(replace(trim(rf), ',', '') AS DOUBLE) END AS rain_mm, (coalesce(contains(inflowqy, ','), false) OR coalesce(contains(totdcwtrqy, ','), false) OR coalesce(contains(rsvwtqy, ','), false) OR coalesce(contains(rsvwtrt, ','), false) OR coalesce(contains(lowlevel, ','), false) OR coalesce(contains(rf, ','), false)) AS fix_comma, coalesce(CASE WHEN regexp_full_match(replace(trim(inflowqy), ',', ''), '-?[0-9]+(\.[0-9]+)?') THEN CAST(replace(trim(inflowqy), ',', '') AS DOUBLE) END <= 0, false) AS inflow_le0 FROM dam_hourly

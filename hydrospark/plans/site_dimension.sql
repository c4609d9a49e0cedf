-- site_dimension: reference query in DuckDB SQL over the raw tables as views.
WITH spec_k AS (
  SELECT regexp_replace(regexp_replace(regexp_replace(damnm, '\([^)]*\)', '', 'g'), '댐', '', 'g'), '\s', '', 'g') AS k, damdgr AS river, CASE WHEN regexp_full_match(replace(trim(dgrar), ',', ''), '-?[0-9]+(\.[0-9]+)?') THEN CAST(replace(trim(dgrar), ',', '') AS DOUBLE) END AS basin_km2, CASE WHEN regexp_full_match(replace(trim(hg), ',', ''), '-?[0-9]+(\.[0-9]+)?') THEN CAST(replace(trim(hg), ',', '') AS DOUBLE) END AS height_m, CASE WHEN regexp_full_match(replace(trim(totRsvwtcpcty), ',', ''), '-?[0-9]+(\.[0-9]+)?') THEN CAST(replace(trim(totRsvwtcpcty), ',', '') AS DOUBLE) END AS capacity, CASE WHEN regexp_full_match(replace(trim(planFwal), ',', ''), '-?[0-9]+(\.[0-9]+)?') THEN CAST(replace(trim(planFwal), ',', '') AS DOUBLE) END AS plan, CASE WHEN regexp_full_match(replace(trim(floodseLmttWal), ',', ''), '-?[0-9]+(\.[0-9]+)?') THEN CAST(replace(trim(floodseLmttWal), ',', '') AS DOUBLE) END AS limit_level, CASE WHEN regexp_full_match(replace(trim(ordtmFwal), ',', ''), '-?[0-9]+(\.[0-9]+)?') THEN CAST(replace(trim(ordtmFwal), ',', '') AS DOUBLE) END AS normal, CASE WHEN regexp_full_match(replace(trim(nrmltAl), ',', ''), '-?[0-9]+(\.[0-9]+)?') THEN CAST(replace(trim(nrmltAl), ',', '') AS DOUBLE) END AS crest, CASE WHEN regexp_full_match(replace(trim(lowlevel), ',', ''), '-?[0-9]+(\.[0-9]+)?') THEN CAST(replace(trim(lowlevel), ',', '') AS DOUBLE) END AS low,
    row_number() OVER (PARTITION BY regexp_replace(regexp_replace(regexp_replace(damnm, '\([^)]*\)', '', 'g'), '댐', '', 'g'), '\s', '', 'g') ORDER BY damdgr DESC NULLS LAST, CASE WHEN regexp_full_match(replace(trim(dgrar), ',', ''), '-?[0-9]+(\.[0-9]+)?') THEN CAST(replace(trim(dgrar), ',', '') AS DOUBLE) END DESC NULLS LAST, CASE WHEN regexp_full_match(replace(trim(hg), ',', ''), '-?[0-9]+(\.[0-9]+)?') THEN CAST(replace(trim(hg), ',', '') AS DOUBLE) END DESC NULLS LAST, CASE WHEN regexp_full_match(replace(trim(totRsvwtcpcty), ',', ''), '-?[0-9]+(\.[0-9]+)?') THEN CAST(replace(trim(totRsvwtcpcty), ',', '') AS DOUBLE) END DESC NULLS LAST, CASE WHEN regexp_full_match(replace(trim(planFwal), ',', ''), '-?[0-9]+(\.[0-9]+)?') THEN CAST(replace(trim(planFwal), ',', '') AS DOUBLE) END DESC NULLS LAST, CASE WHEN regexp_full_match(replace(trim(floodseLmttWal), ',', ''), '-?[0-9]+(\.[0-9]+)?') THEN CAST(replace(trim(floodseLmttWal), ',', '') AS DOUBLE) END DESC NULLS LAST, CASE WHEN regexp_full_match(replace(trim(ordtmFwal), ',', ''), '-?[0-9]+(\.[0-9]+)?') THEN CAST(replace(trim(ordtmFwal), ',', '') AS DOUBLE) END DESC NULLS LAST, CASE WHEN regexp_full_match(replace(trim(nrmltAl), ',', ''), '-?[0-9]+(\.[0-9]+)?') THEN CAST(replace(trim(nrmltAl), ',', '') AS DOUBLE) END DESC NULLS LAST, CASE WHEN regexp_full_match(replace(trim(lowlevel), ',', ''), '-?[0-9]+(\.[0-9]+)?') THEN CAST(replace(trim(lowlevel), ',', '') AS DOUBLE) END DESC NULLS LAST) AS rn
  FROM dam_specs
), sites AS (
  SELECT c.damcode, c.damnm AS name,
    CASE WHEN c.damnm LIKE '%보' THEN 'weir' WHEN contains(c.damnm, '조정지') THEN 'regulating'
         WHEN contains(c.damnm, '하굿둑') THEN 'barrage' ELSE 'dam' END AS kind,
    CASE substr(c.damcode, 1, 1) WHEN '1' THEN '한강' WHEN '2' THEN '낙동강' WHEN '3' THEN '금강'
         WHEN '4' THEN '섬진강' WHEN '5' THEN '영산강' ELSE '기타' END AS basin,
    s.river, s.basin_km2, s.height_m, s.capacity, s.plan, s.limit_level, s.normal, s.crest, s.low
  FROM dam_codes c LEFT JOIN (SELECT * FROM spec_k WHERE rn = 1) s ON s.k = regexp_replace(regexp_replace(regexp_replace(c.damnm, '\([^)]*\)', '', 'g'), '댐', '', 'g'), '\s', '', 'g')
) SELECT damcode, name, kind, basin, kind IN ('dam', 'regulating') AS judgeable, river, basin_km2, height_m, capacity, plan, limit_level, normal, crest, low FROM sites

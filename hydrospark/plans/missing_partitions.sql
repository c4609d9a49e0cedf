-- missing_partitions: reference query in DuckDB SQL over the raw tables as views.
WITH tests AS (
  SELECT DISTINCT 'rain' AS kind, trim(excllncobsrvtcode) AS code FROM stations_rain WHERE contains(obsrvtNm, '시험')
  UNION SELECT DISTINCT 'river', trim(walobsrvtcode) FROM stations_level WHERE contains(obsrvtNm, '시험')
), g AS (
  SELECT DISTINCT 'rain' AS kind, q_damcode AS site, trim(excllncobsrvtcode) AS station FROM stations_rain
  UNION SELECT DISTINCT 'river', q_damcode, trim(walobsrvtcode) FROM stations_level
), units AS (
  SELECT 'dam_hourly' AS dataset, damcode AS site, CAST(NULL AS VARCHAR) AS station, y AS year FROM dam_codes, range(2020, 2026) t(y)
  UNION ALL SELECT 'dam_daily', damcode, NULL, y FROM dam_codes, range(2006, 2026) t(y)
  UNION ALL SELECT CASE kind WHEN 'rain' THEN 'rain_hourly' ELSE 'level_hourly' END, site, station, y
    FROM g, range(2020, 2026) t(y) WHERE NOT EXISTS (SELECT 1 FROM tests WHERE tests.kind = g.kind AND tests.code = g.station)
), named AS (
  SELECT *, site || coalesce('_' || station, '') || '_' || CAST(year AS VARCHAR) AS name FROM units
)
SELECT dataset, site, station, CAST(year AS INT) AS year, make_date(CAST(year AS INT), 1, 1) AS date_from,
  least(make_date(CAST(year AS INT), 12, 31), DATE '2025-12-31') AS date_to
FROM named n WHERE NOT EXISTS (SELECT 1 FROM manifest m WHERE m.edge_added IS NULL AND m.dataset = n.dataset AND m.name = n.name)

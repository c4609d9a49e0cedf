-- load_reconciliation: reference query in DuckDB SQL over the raw tables as views.
WITH raw AS (
  SELECT 'dam_hourly' AS feed, q_damcode || '_' || substr(q_from, 1, 4) AS name, q_from, q_to FROM dam_hourly
  UNION ALL
  SELECT 'dam_daily', q_damcode || '_' || substr(q_from, 1, 4), q_from, q_to FROM dam_daily
  UNION ALL
  SELECT 'rain_hourly', q_damcode || '_' || q_stn || '_' || substr(q_from, 1, 4), q_from, q_to FROM rain_hourly
  UNION ALL
  SELECT 'level_hourly', q_damcode || '_' || q_stn || '_' || substr(q_from, 1, 4), q_from, q_to FROM level_hourly
), loaded AS (
  SELECT feed, name, count(*) AS have FROM raw WHERE q_from <> q_to GROUP BY feed, name
), entries AS (
  SELECT dataset AS feed, name, coalesce(rows, 0) AS want,
    row_number() OVER (PARTITION BY dataset, name ORDER BY t DESC, coalesce(complete, false) DESC, coalesce(rows, 0) DESC) AS place
  FROM manifest WHERE edge_added IS NULL
), units AS (
  SELECT feed, name, coalesce(have, 0) AS have, coalesce(want, 0) AS want, want IS NOT NULL AS listed
  FROM loaded FULL JOIN (SELECT * FROM entries WHERE place = 1) USING (feed, name)
), feeds AS (
  SELECT unnest(['dam_hourly', 'dam_daily', 'rain_hourly', 'level_hourly']) AS feed
)
SELECT feed, coalesce(sum(want), 0) AS expected_rows, coalesce(sum(have), 0) AS loaded_rows,
  count(*) FILTER (WHERE listed AND have = want) AS agreeing,
  count(*) FILTER (WHERE listed AND have > 0 AND have < want) AS short,
  count(*) FILTER (WHERE listed AND have > want) AS surplus,
  count(*) FILTER (WHERE listed AND have = 0 AND want > 0) AS absent,
  count(*) FILTER (WHERE NOT listed) AS unlisted,
  count(*) FILTER (WHERE NOT listed OR have <> want) = 0 AS ok
FROM feeds LEFT JOIN units USING (feed) GROUP BY feed

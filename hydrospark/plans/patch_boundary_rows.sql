-- patch_boundary_rows: reference query in DuckDB SQL over the raw tables as views.
WITH r AS (
  SELECT 'rain_hourly' AS feed, q_damcode, q_stn, q_from, q_to, obsrdt, hourrf AS v1, acmtlrf AS v2, no FROM rain_hourly
  UNION ALL SELECT 'level_hourly', q_damcode, q_stn, q_from, q_to, obsrdt, hourwal, flux, no FROM level_hourly
), u AS (
  SELECT feed, q_damcode, q_stn, q_from, max(q_to) AS q_to, substr(q_from, 1, 4) || '-12-31 24:00' AS stamp,
    bool_or(trim(obsrdt) = substr(q_from, 1, 4) || '-12-31 24:00') AS closed
  FROM r WHERE q_from <> q_to GROUP BY feed, q_damcode, q_stn, q_from
), p AS (
  SELECT * FROM (SELECT *, trim(obsrdt) AS stamp, row_number() OVER (PARTITION BY feed, q_damcode, q_stn, trim(obsrdt)
    ORDER BY v1 DESC NULLS LAST, v2 DESC NULLS LAST, no DESC NULLS LAST, obsrdt DESC) AS rn FROM r WHERE q_from = q_to) WHERE rn = 1
)
SELECT u.feed, u.q_damcode, u.q_stn, u.q_from, u.q_to, p.obsrdt, p.v1, p.v2, p.no
FROM u JOIN p ON u.feed = p.feed AND u.q_damcode = p.q_damcode AND u.q_stn = p.q_stn AND u.stamp = p.stamp
WHERE NOT u.closed

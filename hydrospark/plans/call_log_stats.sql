-- call_log_stats: reference query in DuckDB SQL over the raw tables as views.
WITH c AS (
  SELECT *, CASE WHEN ends_with(op, '/hourlist') THEN 'dam_hourly' WHEN ends_with(op, '/delist') THEN 'dam_daily'
    WHEN ends_with(op, '/hourrflist') THEN 'rain_hourly' WHEN ends_with(op, '/hourwallist') THEN 'level_hourly' ELSE 'meta' END AS feed,
    rows IS NULL AND coalesce(status = 429, false) AS f429
  FROM calls
), c2 AS (
  SELECT *, rows IS NULL AND NOT f429 AND coalesce(problem = 'empty_body', false) AS fe FROM c
), c3 AS (
  SELECT *, rows IS NULL AND NOT f429 AND NOT fe AND coalesce(problem = 'URLError', false) AS fn FROM c2
), med AS (
  SELECT feed, sec FROM (SELECT feed, sec, row_number() OVER (PARTITION BY feed ORDER BY sec) AS r,
    count(*) OVER (PARTITION BY feed) AS n FROM c3 WHERE sec IS NOT NULL) WHERE r = n // 2 + 1
)
SELECT feed, count(*) AS calls, count(rows) AS ok, count_if(attempt > 1) AS retries, count_if(f429) AS fail_429,
  count_if(fe) AS fail_empty, count_if(fn) AS fail_network, count_if(rows IS NULL AND NOT f429 AND NOT fe AND NOT fn) AS fail_other,
  (SELECT sec FROM med WHERE med.feed = c3.feed) AS median_sec
FROM c3 GROUP BY feed

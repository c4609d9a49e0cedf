-- read_raw: reference query in DuckDB SQL over the raw tables as views.
SELECT 'dam_hourly' AS feed, q_damcode AS site, CAST(NULL AS VARCHAR) AS stn, q_from, q_to, obsrdt AS stamp,
  map_from_entries(list_filter([{'key': 'inflowqy', 'value': inflowqy}, {'key': 'totdcwtrqy', 'value': totdcwtrqy}, {'key': 'rsvwtqy', 'value': rsvwtqy}, {'key': 'rsvwtrt', 'value': rsvwtrt}, {'key': 'lowlevel', 'value': lowlevel}, {'key': 'rf', 'value': rf}], lambda e: e.value IS NOT NULL)) AS fields
FROM dam_hourly

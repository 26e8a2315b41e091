WITH {panel},
cut AS (SELECT max(hours_from_start) - 24 AS cutoff FROM panel),
last AS (
  SELECT series_id, arg_max(y, hours_from_start) AS last
  FROM panel, cut WHERE hours_from_start <= cutoff GROUP BY series_id
)
SELECT series_id, cutoff AS origin, CAST(s.step AS INTEGER) AS step, cutoff + s.step AS time_idx, last AS value
FROM last, cut, range(1, 25) s(step)

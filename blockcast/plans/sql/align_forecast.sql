WITH {panel},
cut AS (SELECT max(hours_from_start) - 24 AS cutoff FROM panel),
last AS (
  SELECT series_id, arg_max(y, hours_from_start) AS last
  FROM panel, cut WHERE hours_from_start <= cutoff GROUP BY series_id
)
SELECT p.series_id, p.hours_from_start AS time_idx, CAST(p.hours_from_start - cutoff AS INTEGER) AS step,
       l.last AS forecast, p.y AS actual, p.y - l.last AS error
FROM panel p JOIN last l USING (series_id), cut
WHERE p.hours_from_start > cutoff

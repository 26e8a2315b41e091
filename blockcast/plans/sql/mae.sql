WITH {panel},
cut AS (SELECT max(hours_from_start) - 24 AS cutoff FROM panel),
last AS (
  SELECT series_id, arg_max(y, hours_from_start) AS last
  FROM panel, cut WHERE hours_from_start <= cutoff GROUP BY series_id
)
SELECT count(*) AS n, avg(abs(p.y - l.last)) AS mae
FROM panel p JOIN last l USING (series_id), cut
WHERE p.hours_from_start > cutoff

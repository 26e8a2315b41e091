WITH {panel},
cut AS (SELECT max(hours_from_start) - 24 AS cutoff FROM panel),
prof AS (
  SELECT series_id, hours_from_start % 24 AS pos,
         quantile_cont(y, [0.02, 0.1, 0.25, 0.5, 0.75, 0.9, 0.98]) AS qs
  FROM panel, cut WHERE hours_from_start <= cutoff GROUP BY ALL
),
f AS (
  SELECT p.series_id, cutoff + s.step AS time_idx, q.quantile, p.qs[q.i] AS value
  FROM prof p, cut, range(1, 25) s(step),
       (VALUES (1, 0.02), (2, 0.1), (3, 0.25), (4, 0.5), (5, 0.75), (6, 0.9), (7, 0.98)) q(i, quantile)
  WHERE (cutoff + s.step) % 24 = p.pos
)
SELECT f.quantile, count(*) AS n,
       avg(greatest(f.quantile * (a.y - f.value), (f.quantile - 1) * (a.y - f.value))) AS loss
FROM f JOIN panel a ON a.series_id = f.series_id AND a.hours_from_start = f.time_idx
GROUP BY f.quantile

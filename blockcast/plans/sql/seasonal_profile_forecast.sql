WITH {panel},
cut AS (SELECT max(hours_from_start) - 24 AS cutoff FROM panel),
prof AS (
  SELECT series_id, hours_from_start % 24 AS pos,
         quantile_cont(y, [0.02, 0.1, 0.25, 0.5, 0.75, 0.9, 0.98]) AS qs
  FROM panel, cut WHERE hours_from_start <= cutoff GROUP BY ALL
),
steps AS (
  SELECT p.series_id, CAST(s.step AS INTEGER) AS step, cutoff + s.step AS time_idx, p.qs
  FROM prof p, cut, range(1, 25) s(step)
  WHERE (cutoff + s.step) % 24 = p.pos
)
SELECT s.series_id, s.step, s.time_idx, q.quantile, s.qs[q.i] AS value, a.y AS actual
FROM steps s
CROSS JOIN (SELECT * FROM (VALUES (1, 0.02), (2, 0.1), (3, 0.25), (4, 0.5), (5, 0.75), (6, 0.9), (7, 0.98)) t(i, quantile)) q
LEFT JOIN panel a ON a.series_id = s.series_id AND a.hours_from_start = s.time_idx

-- shared: every history of up to 168 hours with the 24 hours after it, of eligible blocks' gap-filled rows
bounds AS (
  SELECT series_id, min(hours_from_start) AS lo, max(hours_from_start) AS hi FROM panel
  WHERE series_id IN (SELECT census_id FROM eligible) GROUP BY series_id
),
grid AS (SELECT series_id, unnest(range(lo, hi + 1)) AS idx FROM bounds),
filled AS (
  SELECT g.series_id, g.idx, last_value(p.y IGNORE NULLS) OVER (PARTITION BY g.series_id ORDER BY g.idx) AS y
  FROM grid g LEFT JOIN panel p ON p.series_id = g.series_id AND p.hours_from_start = g.idx
),
series AS (SELECT series_id, min(idx) AS lo, max(idx) AS hi, list(y ORDER BY idx) AS ys FROM filled GROUP BY series_id),
windows AS (
  SELECT series_id, lo, hi, origin, ys[greatest(origin - lo - 166, 1) : origin - lo + 1] AS history, ys[origin - lo + 2 : origin - lo + 25] AS future
  FROM (SELECT *, unnest(range(lo + 83, hi - 23)) AS origin FROM series)
)

WITH {panel},
bounds AS (SELECT series_id, min(hours_from_start) AS lo, max(hours_from_start) AS hi FROM panel GROUP BY series_id),
grid AS (SELECT series_id, unnest(range(lo, hi + 1)) AS hours_from_start FROM bounds)
SELECT g.series_id, g.hours_from_start,
       last_value(p.y IGNORE NULLS) OVER (PARTITION BY g.series_id ORDER BY g.hours_from_start
                                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS y,
       p.y IS NULL AS filled
FROM grid g LEFT JOIN panel p USING (series_id, hours_from_start)

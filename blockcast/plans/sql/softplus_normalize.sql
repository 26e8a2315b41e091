WITH {panel},
cut AS (SELECT max(hours_from_start) - 24 AS cutoff FROM panel),
t AS (SELECT *, greatest(y, 1e-6) + ln(1 - exp(-greatest(y, 1e-6))) AS tv FROM panel),
st AS (
  SELECT series_id, avg(tv) AS center,
         CASE WHEN stddev_samp(tv) IS NULL OR stddev_samp(tv) = 0 THEN 1.0 ELSE stddev_samp(tv) END AS scale
  FROM t, cut WHERE hours_from_start <= cutoff GROUP BY series_id
)
SELECT series_id, hours_from_start, y, (tv - center) / scale AS z FROM t LEFT JOIN st USING (series_id)

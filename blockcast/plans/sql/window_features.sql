WITH {windows},
cut AS (SELECT max(hours_from_start) - 24 AS cutoff FROM panel),
stats AS (
  SELECT series_id, avg(y) AS center, coalesce(nullif(stddev_samp(y), 0), 1) AS scale
  FROM filled, cut WHERE idx <= cutoff GROUP BY series_id
)
SELECT series_id, origin, CAST(len(history) AS INTEGER) AS encoder_length, center, scale,
       list_transform(range(1 - len(history), 25), lambda i: CAST(i AS INTEGER)) AS relative_idx
FROM windows JOIN stats USING (series_id), cut WHERE origin + 24 <= cutoff

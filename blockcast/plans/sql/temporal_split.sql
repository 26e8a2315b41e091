WITH {panel},
cut AS (SELECT max(hours_from_start) - 24 AS cutoff FROM panel)
SELECT series_id, hours_from_start, CASE WHEN hours_from_start <= cutoff THEN 'train' ELSE 'test' END AS split
FROM panel, cut

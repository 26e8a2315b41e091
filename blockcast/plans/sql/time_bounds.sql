WITH {panel}, {meters}, {traffic}
SELECT 'population' AS panel, min(time) AS first_time, max(time) AS last_time, max(hours_from_start) AS max_index FROM panel
UNION ALL
SELECT 'electricity', min(time), max(time), max(hours_from_start) FROM epanel
UNION ALL
SELECT 'traffic', CAST(min(month) AS TIMESTAMP), CAST(max(month) AS TIMESTAMP), max(time_idx) FROM tpanel

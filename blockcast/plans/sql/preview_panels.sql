WITH {panel}, {eligible}, {meters}, {traffic},
rows AS (
  SELECT 'population' AS panel, series_id, time, y AS value FROM panel WHERE series_id IN (SELECT census_id FROM eligible)
  UNION ALL SELECT 'electricity', consumer_id, time, power_usage FROM epanel
  UNION ALL SELECT 'traffic', station_no, CAST(month AS TIMESTAMP), volume FROM tpanel
)
SELECT panel, CAST(row_number() OVER (PARTITION BY panel ORDER BY time, series_id) AS INTEGER) AS position, series_id, time, value
FROM rows QUALIFY position <= 5

WITH {panel},
forecasts AS ({seasonal_forecast}),
bands AS (
  SELECT series_id, time_idx, max(value) FILTER (quantile = 0.1) AS q10, max(value) FILTER (quantile = 0.5) AS q50,
         max(value) FILTER (quantile = 0.9) AS q90
  FROM forecasts GROUP BY series_id, time_idx
),
recent AS (
  SELECT series_id, hours_from_start AS time_idx, y AS actual FROM panel
  WHERE hours_from_start > (SELECT max(hours_from_start) - 192 FROM panel)
)
SELECT series_id, time_idx, actual, q10, q50, q90, abs(actual - q50) AS abs_error
FROM recent FULL JOIN bands USING (series_id, time_idx)

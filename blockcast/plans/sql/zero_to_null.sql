WITH {meters}
SELECT consumer_id, time, nullif(mean, 0.0) AS mean, n AS readings FROM hourly

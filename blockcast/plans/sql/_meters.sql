-- shared: unique sheet lines as long readings and their hourly means over each sheet's span
lines AS (
  SELECT * FROM meter_sheets
  QUALIFY row_number() OVER (PARTITION BY sheet_id, stamp_text ORDER BY line_id) = 1
),
readings AS (
  SELECT sheet_id, CAST(sheet_id AS VARCHAR) || ':' || meter AS consumer_id,
         strptime(stamp_text, '%Y-%m-%d %H:%M:%S') AS stamp,
         TRY_CAST(replace(trim(text), ',', '.') AS DOUBLE) AS reading
  FROM lines UNPIVOT INCLUDE NULLS (text FOR meter IN (COLUMNS('^mt_')))
),
binned AS (SELECT *, CAST(floor(epoch(stamp) / 3600) AS BIGINT) AS bin FROM readings),
span AS (SELECT sheet_id, min(bin) AS lo, max(bin) AS hi FROM binned GROUP BY sheet_id),
meters AS (SELECT DISTINCT sheet_id, consumer_id FROM binned),
grid AS (SELECT m.consumer_id, unnest(range(s.lo, s.hi + 1)) AS bin FROM meters m JOIN span s USING (sheet_id)),
means AS (SELECT consumer_id, bin, avg(reading) AS mean, count(reading) AS n FROM binned GROUP BY ALL),
hourly AS (
  SELECT g.consumer_id, g.bin, make_timestamp(g.bin * 3600 * 1000000) AS time, m.mean, coalesce(m.n, 0) AS n
  FROM grid g LEFT JOIN means m USING (consumer_id, bin)
),
trimmed AS (
  SELECT consumer_id, bin, time, coalesce(nullif(mean, 0.0), 0.0) AS power_usage FROM (
    SELECT *, min(CASE WHEN nullif(mean, 0.0) IS NOT NULL THEN bin END) OVER (PARTITION BY consumer_id) AS f,
              max(CASE WHEN nullif(mean, 0.0) IS NOT NULL THEN bin END) OVER (PARTITION BY consumer_id) AS l
    FROM hourly) WHERE bin BETWEEN f AND l
),
epanel AS (
  SELECT consumer_id, time, power_usage, bin - (SELECT min(bin) FROM binned) AS hours_from_start,
         CAST(floor((bin - (SELECT min(bin) FROM binned)) / 24) AS BIGINT) AS days_from_start
  FROM trimmed
)

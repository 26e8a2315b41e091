WITH {traffic}
SELECT DISTINCT month, CAST(epoch(CAST(month AS TIMESTAMP)) AS BIGINT) AS epoch_seconds FROM melted

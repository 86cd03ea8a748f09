WITH d AS (SELECT CAST(rated_at AS DATE) AS day, epoch_us(ingested_at) - epoch_us(rated_at) AS delay FROM ratings)
SELECT day, count(*) AS rows, count(*) FILTER (WHERE delay > 86400000000) AS late,
       count(*) FILTER (WHERE delay < 0) AS early, CAST(floor(max(delay) / 1000000) AS BIGINT) AS max_delay_seconds
FROM d GROUP BY day

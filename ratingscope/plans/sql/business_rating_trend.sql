WITH v AS (
  SELECT *, row_number() OVER (PARTITION BY review_id, user_id, business_id
                               ORDER BY reviewed_at DESC, arrived_at DESC, stars DESC) AS n
  FROM timed_reviews WHERE stars >= 1 AND stars <= 5),
r AS (SELECT business_id, stars, epoch_us(reviewed_at) >= epoch_us(TIMESTAMP '2026-07-01') AS recent FROM v WHERE n = 1)
SELECT business_id, count(*) FILTER (WHERE recent) AS recent_reviews, avg(stars) FILTER (WHERE recent) AS recent_avg,
       count(*) FILTER (WHERE NOT recent) AS earlier_reviews, avg(stars) FILTER (WHERE NOT recent) AS earlier_avg,
       avg(stars) FILTER (WHERE recent) - avg(stars) FILTER (WHERE NOT recent) AS change
FROM r GROUP BY business_id

WITH r AS (
  SELECT business_id, user_id, CAST(min(reviewed_at) AS DATE) AS day
  FROM timed_reviews GROUP BY review_id, user_id, business_id),
d AS (SELECT business_id, day, count(*) AS reviews, count(DISTINCT user_id) AS reviewers FROM r GROUP BY ALL),
u AS (
  SELECT d.business_id, d.day, d.reviews, d.reviewers, coalesce(sum(p.reviews), 0) / 28.0 AS daily_average
  FROM d LEFT JOIN d p ON p.business_id = d.business_id AND p.day < d.day AND p.day >= d.day - 28
  GROUP BY ALL)
SELECT * FROM u WHERE reviews >= 10 AND reviews > 5 * daily_average

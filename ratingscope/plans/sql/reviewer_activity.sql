WITH d AS (SELECT DISTINCT review_id, user_id, business_id, stars FROM reviews)
SELECT user_id, count(DISTINCT review_id) AS reviews, count(DISTINCT business_id) AS businesses,
       avg(stars) AS avg_stars
FROM d GROUP BY user_id

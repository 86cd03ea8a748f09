WITH a AS (SELECT business_id, avg(stars) AS avg_stars FROM reviews
           WHERE stars IS NOT NULL GROUP BY business_id)
SELECT business_id, avg_stars,
       row_number() OVER (ORDER BY avg_stars DESC, business_id ASC) AS rank
FROM a QUALIFY rank <= 10

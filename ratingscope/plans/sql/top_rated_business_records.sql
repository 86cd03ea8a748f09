WITH a AS (SELECT business_id, avg(stars) AS avg_stars FROM reviews
           WHERE stars IS NOT NULL GROUP BY business_id),
t AS (SELECT business_id FROM a
      ORDER BY avg_stars DESC, business_id DESC LIMIT 10)
SELECT b.business_id, b.full_address, b.categories
FROM businesses b WHERE b.business_id IN (SELECT business_id FROM t)

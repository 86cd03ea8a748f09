WITH a AS (SELECT business_id, avg(stars) AS avg_stars FROM reviews
           WHERE stars IS NOT NULL GROUP BY business_id),
t AS (SELECT business_id, avg_stars,
             row_number() OVER (ORDER BY avg_stars DESC, business_id DESC) AS rank
      FROM a QUALIFY rank <= 10)
SELECT b.business_id, b.full_address, b.categories, t.avg_stars, t.rank
FROM businesses b JOIN t ON b.business_id = t.business_id

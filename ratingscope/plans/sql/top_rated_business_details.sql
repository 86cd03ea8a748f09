WITH a AS (SELECT business_id, avg(stars) AS avg_stars FROM reviews
           WHERE stars IS NOT NULL GROUP BY business_id),
t AS (SELECT business_id, avg_stars,
             row_number() OVER (ORDER BY avg_stars DESC, business_id DESC) AS rank
      FROM a QUALIFY rank <= 10),
f AS (SELECT business_id, full_address, categories,
             row_number() OVER (PARTITION BY business_id
                                ORDER BY full_address ASC NULLS FIRST, categories ASC NULLS FIRST) AS rn
      FROM businesses)
SELECT f.business_id, f.full_address, f.categories, t.avg_stars, t.rank
FROM t JOIN f ON f.business_id = t.business_id AND f.rn = 1

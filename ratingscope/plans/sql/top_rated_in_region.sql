WITH a AS (SELECT business_id, avg(stars) AS avg_stars FROM reviews
           WHERE stars IS NOT NULL GROUP BY business_id),
j AS (SELECT b.business_id, b.full_address, b.categories, a.avg_stars
      FROM businesses b JOIN a ON a.business_id = b.business_id
      WHERE regexp_full_match(b.full_address, '.*CA.*') AND b.categories IS NOT NULL)
SELECT *, row_number() OVER (ORDER BY avg_stars DESC, business_id, full_address, categories) AS rank
FROM j QUALIFY rank <= 10

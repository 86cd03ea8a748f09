SELECT business_id, avg(stars) AS avg_stars, count(stars) AS rated
FROM reviews WHERE stars IS NOT NULL GROUP BY business_id

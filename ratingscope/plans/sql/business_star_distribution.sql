SELECT business_id, count(*) AS reviews,
       count(*) FILTER (WHERE stars = 1.0) AS s1, count(*) FILTER (WHERE stars = 2.0) AS s2,
       count(*) FILTER (WHERE stars = 3.0) AS s3, count(*) FILTER (WHERE stars = 4.0) AS s4,
       count(*) FILTER (WHERE stars = 5.0) AS s5, count(*) FILTER (WHERE stars IS NULL) AS unrated
FROM reviews GROUP BY business_id

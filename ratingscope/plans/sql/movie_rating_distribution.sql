WITH cells AS (SELECT user_id, movie_id, arg_max(rating, (rated_at, ingested_at, rating)) AS rating
         FROM ratings GROUP BY user_id, movie_id)
SELECT movie_id, count(*) AS cells,
       count(*) FILTER (WHERE rating = 1.0) AS r1, count(*) FILTER (WHERE rating = 2.0) AS r2,
       count(*) FILTER (WHERE rating = 3.0) AS r3, count(*) FILTER (WHERE rating = 4.0) AS r4,
       count(*) FILTER (WHERE rating = 5.0) AS r5
FROM cells GROUP BY movie_id

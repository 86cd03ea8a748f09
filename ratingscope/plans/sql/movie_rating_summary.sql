WITH cells AS (SELECT user_id, movie_id, arg_max(rating, (rated_at, ingested_at, rating)) AS rating,
                arg_max(rated_at, (rated_at, ingested_at, rating)) AS rated_at, count(*) AS times
         FROM ratings GROUP BY user_id, movie_id)
SELECT c.movie_id, m.title, sum(times) AS rows, count(*) AS raters, avg(rating) AS avg_rating,
       stddev_pop(rating) AS stddev_rating
FROM cells c LEFT JOIN movies m ON c.movie_id = m.movie_id
GROUP BY c.movie_id, m.title

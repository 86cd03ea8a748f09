WITH cells AS (SELECT user_id, movie_id, arg_max(rating, (rated_at, ingested_at, rating)) AS rating,
                arg_max(rated_at, (rated_at, ingested_at, rating)) AS rated_at, count(*) AS times
         FROM ratings GROUP BY user_id, movie_id),
mm AS (SELECT movie_id, avg(rating) AS mean FROM cells GROUP BY movie_id)
SELECT user_id, count(*) AS rated, avg(rating) AS avg_rating, avg(rating - mm.mean) AS bias
FROM cells c JOIN mm ON c.movie_id = mm.movie_id GROUP BY user_id

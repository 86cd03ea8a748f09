WITH cells AS (SELECT user_id, movie_id, arg_max(rating, (rated_at, ingested_at, rating)) AS rating,
                arg_max(rated_at, (rated_at, ingested_at, rating)) AS rated_at, count(*) AS times
         FROM ratings GROUP BY user_id, movie_id),
g AS (SELECT DISTINCT movie_id, unnest(string_split(genres, '|')) AS genre FROM movies
      WHERE genres <> '(no genres listed)'),
s AS (SELECT movie_id, count(*) AS n, sum(rating) AS total FROM cells GROUP BY movie_id)
SELECT genre, count(*) AS movies, count(s.n) AS rated_movies, coalesce(sum(s.n), 0) AS ratings,
       sum(s.total) / sum(s.n) AS avg_rating
FROM g LEFT JOIN s ON g.movie_id = s.movie_id GROUP BY genre

WITH cells AS (SELECT user_id, movie_id, arg_max(rating, (rated_at, ingested_at, rating)) AS rating,
                arg_max(rated_at, (rated_at, ingested_at, rating)) AS rated_at, count(*) AS times
         FROM ratings GROUP BY user_id, movie_id),
g AS (SELECT DISTINCT movie_id, unnest(string_split(genres, '|')) AS genre FROM movies
      WHERE genres <> '(no genres listed)'),
s AS (SELECT movie_id, count(*) AS raters, avg(rating) AS avg_rating FROM cells GROUP BY movie_id
      HAVING count(*) >= 10)
SELECT genre, row_number() OVER (PARTITION BY genre ORDER BY avg_rating DESC, g.movie_id) AS rank,
       g.movie_id, m.title, avg_rating, raters
FROM g JOIN s ON g.movie_id = s.movie_id JOIN movies m ON m.movie_id = g.movie_id
QUALIFY rank <= 5

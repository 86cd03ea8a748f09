WITH cells AS (SELECT user_id, movie_id, arg_max(rating, (rated_at, ingested_at, rating)) AS rating
         FROM ratings GROUP BY user_id, movie_id),
g AS (SELECT DISTINCT movie_id, unnest(string_split(genres, '|')) AS genre FROM movies
      WHERE genres <> '(no genres listed)'),
c AS (SELECT user_id, genre, count(*) AS liked FROM cells JOIN g ON cells.movie_id = g.movie_id
      WHERE rating >= 4.0 GROUP BY user_id, genre)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY liked DESC, genre) AS rank, genre, liked
FROM c QUALIFY rank <= 3

WITH cells AS (SELECT user_id, movie_id, arg_max(rating, (rated_at, ingested_at, rating)) AS rating,
                arg_max(rated_at, (rated_at, ingested_at, rating)) AS rated_at, count(*) AS times
         FROM ratings GROUP BY user_id, movie_id),
y AS (SELECT movie_id, CAST(regexp_extract(rtrim(title, ' '), '\(([0-9]{4})\)$', 1) AS INTEGER) AS year
      FROM movies WHERE regexp_matches(rtrim(title, ' '), '\(([0-9]{4})\)$')),
s AS (SELECT movie_id, count(*) AS n, sum(rating) AS total FROM cells GROUP BY movie_id)
SELECT year, count(*) AS movies, coalesce(sum(s.n), 0) AS ratings, sum(s.total) / sum(s.n) AS avg_rating
FROM y LEFT JOIN s ON y.movie_id = s.movie_id GROUP BY year

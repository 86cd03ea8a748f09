WITH rb AS (SELECT 'reviews.business_id' AS source, business_id AS value, count(*) AS rows,
                   count(*) / (SELECT count(*) FROM reviews) AS share,
                   row_number() OVER (ORDER BY count(*) DESC, business_id) AS rank
            FROM reviews GROUP BY business_id QUALIFY rank <= 5),
ru AS (SELECT 'reviews.user_id' AS source, user_id AS value, count(*) AS rows,
              count(*) / (SELECT count(*) FROM reviews) AS share,
              row_number() OVER (ORDER BY count(*) DESC, user_id) AS rank
       FROM reviews GROUP BY user_id QUALIFY rank <= 5),
gm AS (SELECT 'ratings.movie_id' AS source, CAST(movie_id AS VARCHAR) AS value, count(*) AS rows,
              count(*) / (SELECT count(*) FROM ratings) AS share,
              row_number() OVER (ORDER BY count(*) DESC, movie_id) AS rank
       FROM ratings GROUP BY movie_id QUALIFY rank <= 5),
gu AS (SELECT 'ratings.user_id' AS source, CAST(user_id AS VARCHAR) AS value, count(*) AS rows,
              count(*) / (SELECT count(*) FROM ratings) AS share,
              row_number() OVER (ORDER BY count(*) DESC, user_id) AS rank
       FROM ratings GROUP BY user_id QUALIFY rank <= 5)
SELECT source, rank, value, rows, share FROM rb
UNION ALL SELECT source, rank, value, rows, share FROM ru
UNION ALL SELECT source, rank, value, rows, share FROM gm
UNION ALL SELECT source, rank, value, rows, share FROM gu

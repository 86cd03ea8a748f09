WITH u AS (SELECT DISTINCT user_id FROM ratings), m AS (SELECT DISTINCT movie_id FROM ratings)
SELECT CAST(date_trunc('month', requested_at) AS DATE) AS month, count(*) AS requests,
       count(DISTINCT (p.user_id, p.movie_id)) AS distinct_pairs,
       count(*) FILTER (WHERE p.user_id IN (SELECT user_id FROM u) AND p.movie_id IN (SELECT movie_id FROM m)) AS answerable,
       count(*) FILTER (WHERE p.user_id NOT IN (SELECT user_id FROM u)) AS unknown_user,
       count(*) FILTER (WHERE p.movie_id NOT IN (SELECT movie_id FROM m)) AS unknown_movie
FROM prediction_requests p GROUP BY 1

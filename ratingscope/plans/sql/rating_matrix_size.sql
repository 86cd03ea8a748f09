SELECT count(DISTINCT user_id) AS users, count(DISTINCT movie_id) AS movies, count(*) AS rows,
       count(DISTINCT (user_id, movie_id)) AS pairs
FROM ratings

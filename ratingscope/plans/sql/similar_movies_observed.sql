WITH cells AS (SELECT user_id, movie_id, arg_max(rating, (rated_at, ingested_at, rating)) AS rating
         FROM ratings GROUP BY user_id, movie_id),
mm AS (SELECT movie_id, avg(rating) AS mean FROM cells GROUP BY movie_id),
c AS (SELECT cells.user_id, cells.movie_id, cells.rating - mm.mean AS c FROM cells JOIN mm ON cells.movie_id = mm.movie_id),
n AS (SELECT movie_id, sqrt(sum(c * c)) AS norm FROM c GROUP BY movie_id),
pc AS (SELECT user_id, c AS pc FROM c WHERE movie_id = 1),
d AS (SELECT c.movie_id, sum(c.c * pc.pc) AS dot FROM c JOIN pc ON c.user_id = pc.user_id
      WHERE c.movie_id <> 1 GROUP BY c.movie_id),
pn AS (SELECT norm AS pn FROM n WHERE movie_id = 1 AND norm > 0),
s AS (SELECT n.movie_id, coalesce(d.dot, 0) / (n.norm * pn.pn) AS similarity
      FROM n LEFT JOIN d ON n.movie_id = d.movie_id CROSS JOIN pn
      WHERE n.movie_id <> 1 AND n.norm > 0),
r AS (SELECT movie_id, similarity, row_number() OVER (ORDER BY round(similarity, 12) DESC, movie_id) AS rank
      FROM s QUALIFY rank <= 10)
SELECT r.movie_id, m.title, m.genres, r.similarity, r.rank FROM r JOIN movies m ON m.movie_id = r.movie_id

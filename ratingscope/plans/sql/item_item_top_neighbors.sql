WITH cells AS (SELECT user_id, movie_id, arg_max(rating, (rated_at, ingested_at, rating)) AS rating
         FROM ratings GROUP BY user_id, movie_id),
mm AS (SELECT movie_id, avg(rating) AS mean FROM cells GROUP BY movie_id),
c AS (SELECT cells.user_id, cells.movie_id, cells.rating - mm.mean AS c FROM cells JOIN mm ON cells.movie_id = mm.movie_id),
n AS (SELECT movie_id, sqrt(sum(c * c)) AS norm FROM c GROUP BY movie_id),
p AS (SELECT a.movie_id AS movie_id, b.movie_id AS neighbor_id, sum(a.c * b.c) AS dot, count(*) AS common
      FROM c a JOIN c b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
      GROUP BY 1, 2 HAVING count(*) >= 3),
s AS (SELECT p.movie_id, p.neighbor_id, p.dot / (na.norm * nb.norm) AS similarity, p.common
      FROM p JOIN n na ON na.movie_id = p.movie_id JOIN n nb ON nb.movie_id = p.neighbor_id
      WHERE na.norm > 0 AND nb.norm > 0)
SELECT movie_id, row_number() OVER (PARTITION BY movie_id ORDER BY round(similarity, 12) DESC, neighbor_id) AS rank,
       neighbor_id, similarity, common
FROM s QUALIFY rank <= 10

WITH w AS (SELECT max(len(cells)) AS width FROM item_vectors),
p AS (SELECT movie_id, list_concat(cells, list_transform(range(CAST((SELECT width FROM w) - len(cells) AS BIGINT)), lambda i: 0.0)) AS v
      FROM item_vectors),
m AS (SELECT movie_id, v, list_avg(list_filter(v, lambda x: x <> 0)) AS mean FROM p),
c AS (SELECT movie_id, list_transform(v, lambda x: x - mean) AS c FROM m WHERE mean IS NOT NULL),
n AS (SELECT movie_id, c, sqrt(list_sum(list_transform(c, lambda x: x * x))) AS norm FROM c),
ok AS (SELECT * FROM n WHERE norm > 0),
probe AS (SELECT c AS pc, norm AS pn FROM ok WHERE movie_id = 1),
s AS (SELECT movie_id, list_dot_product(c, pc) / (norm * pn) AS similarity FROM ok CROSS JOIN probe
      WHERE movie_id <> 1),
r AS (SELECT movie_id, similarity, row_number() OVER (ORDER BY round(similarity, 12) DESC, movie_id) AS rank
      FROM s QUALIFY rank <= 5)
SELECT r.movie_id, mv.title, mv.genres, r.similarity, r.rank FROM r JOIN movies mv ON mv.movie_id = r.movie_id

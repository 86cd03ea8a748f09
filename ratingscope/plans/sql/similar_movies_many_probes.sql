WITH w AS (SELECT max(len(cells)) AS width FROM item_vectors),
p AS (SELECT movie_id, list_concat(cells, list_transform(range(CAST((SELECT width FROM w) - len(cells) AS BIGINT)), lambda i: 0.0)) AS v
      FROM item_vectors),
m AS (SELECT movie_id, v, list_avg(list_filter(v, lambda x: x <> 0)) AS mean FROM p),
c AS (SELECT movie_id, list_transform(v, lambda x: x - mean) AS c FROM m WHERE mean IS NOT NULL),
n AS (SELECT movie_id, c, sqrt(list_sum(list_transform(c, lambda x: x * x))) AS norm FROM c),
ok AS (SELECT * FROM n WHERE norm > 0),
s AS (SELECT a.movie_id AS probe_id, b.movie_id, list_dot_product(a.c, b.c) / (a.norm * b.norm) AS similarity
      FROM ok a JOIN ok b ON a.movie_id <> b.movie_id WHERE contains(CAST(a.movie_id AS VARCHAR), '1')),
r AS (SELECT *, row_number() OVER (PARTITION BY probe_id ORDER BY round(similarity, 9) DESC, movie_id) AS rank
      FROM s QUALIFY rank <= 5)
SELECT r.probe_id, r.rank, r.movie_id, mv.title, mv.genres, r.similarity FROM r JOIN movies mv ON mv.movie_id = r.movie_id

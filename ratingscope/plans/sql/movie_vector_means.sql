SELECT movie_id, len(list_filter(cells, lambda x: x <> 0)) AS rated,
       list_avg(list_filter(cells, lambda x: x <> 0)) AS mean, len(cells) AS width
FROM item_vectors

WITH v AS (SELECT review_id, user_id, business_id, stars, count(*) AS n FROM reviews
           GROUP BY review_id, user_id, business_id, stars)
SELECT review_id, sum(n) AS copies, count(*) AS versions, count(*) > 1 AS conflicting,
       coalesce(list_sort(list_distinct(list(stars) FILTER (WHERE stars IS NOT NULL))), []) AS star_values
FROM v GROUP BY review_id HAVING sum(n) > 1

WITH m AS (SELECT DISTINCT user_id, business_id FROM reviews),
p AS (SELECT a.business_id AS first_id, b.business_id AS second_id, count(*) AS shared
      FROM m a JOIN m b ON a.user_id = b.user_id AND a.business_id < b.business_id
      GROUP BY 1, 2 HAVING count(*) >= 2)
SELECT row_number() OVER (ORDER BY shared DESC, first_id, second_id) AS rank, first_id, second_id, shared
FROM p QUALIFY rank <= 20

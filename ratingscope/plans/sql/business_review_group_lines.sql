WITH k AS (SELECT business_id FROM (SELECT business_id FROM businesses UNION SELECT business_id FROM reviews)
           ORDER BY business_id LIMIT 5),
b AS (SELECT business_id,
             string_agg('(' || coalesce(business_id, '') || ',' || coalesce(full_address, '') || ','
                        || coalesce(categories, '') || ')', ','
                        ORDER BY business_id ASC NULLS FIRST, full_address ASC NULLS FIRST, categories ASC NULLS FIRST) AS bag
      FROM businesses WHERE business_id IN (SELECT business_id FROM k) GROUP BY business_id),
r AS (SELECT business_id,
             string_agg('(' || coalesce(review_id, '') || ',' || coalesce(user_id, '') || ',' || coalesce(business_id, '')
                        || ',' || coalesce(CAST(stars AS VARCHAR), '') || ')', ','
                        ORDER BY review_id ASC NULLS FIRST, user_id ASC NULLS FIRST, business_id ASC NULLS FIRST, stars ASC NULLS FIRST) AS bag
      FROM reviews WHERE business_id IN (SELECT business_id FROM k) GROUP BY business_id)
SELECT k.business_id || ':{' || coalesce(b.bag, '') || '}:{' || coalesce(r.bag, '') || '}' AS line
FROM k LEFT JOIN b ON k.business_id = b.business_id LEFT JOIN r ON k.business_id = r.business_id

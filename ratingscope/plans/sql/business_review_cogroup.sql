WITH k AS (SELECT business_id FROM (SELECT business_id FROM businesses UNION SELECT business_id FROM reviews)
           ORDER BY business_id LIMIT 5),
b AS (SELECT business_id,
             list({'business_id': business_id, 'full_address': full_address, 'categories': categories}
                  ORDER BY business_id ASC NULLS FIRST, full_address ASC NULLS FIRST, categories ASC NULLS FIRST) AS businesses
      FROM businesses WHERE business_id IN (SELECT business_id FROM k) GROUP BY business_id),
r AS (SELECT business_id,
             list({'review_id': review_id, 'user_id': user_id, 'business_id': business_id, 'stars': stars}
                  ORDER BY review_id ASC NULLS FIRST, user_id ASC NULLS FIRST, business_id ASC NULLS FIRST, stars ASC NULLS FIRST) AS reviews
      FROM reviews WHERE business_id IN (SELECT business_id FROM k) GROUP BY business_id)
SELECT k.business_id, coalesce(b.businesses, []) AS businesses, coalesce(r.reviews, []) AS reviews
FROM k LEFT JOIN b ON k.business_id = b.business_id LEFT JOIN r ON k.business_id = r.business_id

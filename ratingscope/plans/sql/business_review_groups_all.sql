WITH b AS (SELECT business_id,
                  list({'business_id': business_id, 'full_address': full_address, 'categories': categories}
                       ORDER BY business_id ASC NULLS FIRST, full_address ASC NULLS FIRST, categories ASC NULLS FIRST) AS businesses
           FROM businesses GROUP BY business_id),
r AS (SELECT business_id,
             list({'review_id': review_id, 'user_id': user_id, 'business_id': business_id, 'stars': stars}
                  ORDER BY review_id ASC NULLS FIRST, user_id ASC NULLS FIRST, business_id ASC NULLS FIRST, stars ASC NULLS FIRST) AS reviews
      FROM reviews GROUP BY business_id)
SELECT coalesce(b.business_id, r.business_id) AS business_id, coalesce(b.businesses, []) AS businesses,
       coalesce(r.reviews, []) AS reviews
FROM b FULL OUTER JOIN r ON b.business_id = r.business_id

WITH b AS (SELECT business_id,
                  list({'business_id': business_id, 'full_address': full_address, 'categories': categories}
                       ORDER BY full_address, categories ASC NULLS FIRST) AS businesses
           FROM businesses WHERE full_address IS NOT NULL AND NOT regexp_full_match(full_address, '.*CA.*') GROUP BY business_id),
r AS (SELECT business_id,
             list({'review_id': review_id, 'user_id': user_id, 'business_id': business_id, 'stars': stars}
                  ORDER BY review_id ASC NULLS FIRST, user_id ASC NULLS FIRST, stars ASC NULLS FIRST) AS reviews
      FROM reviews GROUP BY business_id)
SELECT r.business_id, r.reviews, coalesce(b.businesses, []) AS businesses FROM r LEFT JOIN b ON b.business_id = r.business_id

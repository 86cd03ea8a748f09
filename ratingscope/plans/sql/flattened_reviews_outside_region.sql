WITH g AS (SELECT DISTINCT business_id FROM reviews ORDER BY business_id LIMIT 5)
SELECT r.review_id, r.user_id, r.business_id, r.stars, b.full_address, b.categories
FROM reviews r JOIN businesses b ON r.business_id = b.business_id
WHERE r.business_id IN (SELECT business_id FROM g)
  AND b.full_address IS NOT NULL AND NOT regexp_full_match(b.full_address, '.*CA.*')
ORDER BY r.business_id ASC NULLS FIRST, r.review_id ASC NULLS FIRST, r.user_id ASC NULLS FIRST,
         r.stars ASC NULLS FIRST, b.full_address ASC NULLS FIRST, b.categories ASC NULLS FIRST
LIMIT 5

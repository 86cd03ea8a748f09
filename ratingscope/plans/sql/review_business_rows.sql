SELECT r.review_id, r.user_id, r.business_id, r.stars, b.full_address, b.categories
FROM reviews r JOIN businesses b ON r.business_id = b.business_id

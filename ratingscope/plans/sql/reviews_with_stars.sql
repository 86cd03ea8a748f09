SELECT DISTINCT review_id, user_id, business_id, stars FROM reviews WHERE stars = 4.0
ORDER BY review_id, user_id, business_id LIMIT 10

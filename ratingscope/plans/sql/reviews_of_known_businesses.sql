SELECT review_id, user_id, business_id, stars FROM reviews
WHERE business_id IN (SELECT business_id FROM businesses)

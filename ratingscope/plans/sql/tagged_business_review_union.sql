SELECT 'business' AS source, business_id, full_address, categories,
       CAST(NULL AS VARCHAR) AS review_id, CAST(NULL AS VARCHAR) AS user_id, CAST(NULL AS DOUBLE) AS stars
FROM businesses
UNION ALL
SELECT 'review', business_id, NULL, NULL, review_id, user_id, stars FROM reviews

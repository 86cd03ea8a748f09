SELECT DISTINCT user_id, stars FROM reviews
WHERE stars IS NOT NULL
  AND business_id IN (SELECT business_id FROM businesses WHERE contains(full_address, 'Stanford'))

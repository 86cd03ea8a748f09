SELECT r.business_id, count(*) AS rows,
       trim(r.business_id) IN (SELECT business_id FROM businesses) AS trimmed_match
FROM reviews r
WHERE r.business_id NOT IN (SELECT business_id FROM businesses)
GROUP BY r.business_id

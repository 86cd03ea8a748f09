WITH f AS (SELECT business_id, full_address FROM (
             SELECT business_id, full_address,
                    row_number() OVER (PARTITION BY business_id
                                       ORDER BY full_address ASC NULLS FIRST, categories ASC NULLS FIRST) AS rn
             FROM businesses) WHERE rn = 1),
s AS (SELECT business_id,
             nullif(regexp_extract(rtrim(full_address, ' '), ', ([A-Z]{2}) ([0-9]{5}|[A-Z][0-9][A-Z] [0-9][A-Z][0-9])$', 1), '') AS state
      FROM f)
SELECT s.state, count(DISTINCT r.business_id) AS businesses, count(*) AS reviews, avg(r.stars) AS avg_stars
FROM reviews r JOIN s ON r.business_id = s.business_id
WHERE r.stars IS NOT NULL AND s.state IS NOT NULL
GROUP BY s.state

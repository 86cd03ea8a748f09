WITH f AS (SELECT business_id, full_address FROM (
             SELECT business_id, full_address,
                    row_number() OVER (PARTITION BY business_id
                                       ORDER BY full_address ASC NULLS FIRST, categories ASC NULLS FIRST) AS rn
             FROM businesses) WHERE rn = 1),
s AS (SELECT business_id,
             regexp_extract(rtrim(full_address, ' '), ', ([A-Z]{2}) ([0-9]{5}|[A-Z][0-9][A-Z] [0-9][A-Z][0-9])$', 1) AS state
      FROM f),
a AS (SELECT business_id, avg(stars) AS avg_stars, count(stars) AS rated FROM reviews
      WHERE stars IS NOT NULL GROUP BY business_id HAVING count(stars) >= 5)
SELECT state, row_number() OVER (PARTITION BY state ORDER BY avg_stars DESC, a.business_id) AS rank,
       a.business_id, avg_stars, rated
FROM a JOIN s ON a.business_id = s.business_id
WHERE s.state IS NOT NULL AND s.state <> ''
QUALIFY rank <= 3

WITH f AS (SELECT business_id, categories FROM (
             SELECT business_id, categories,
                    row_number() OVER (PARTITION BY business_id
                                       ORDER BY full_address ASC NULLS FIRST, categories ASC NULLS FIRST) AS rn
             FROM businesses) WHERE rn = 1),
c AS (SELECT DISTINCT business_id, trim(u.name, ' ') AS category
      FROM f, unnest(string_split(regexp_extract(f.categories, '^List\((.*)\)$', 1), ', ')) AS u(name)
      WHERE regexp_matches(f.categories, '^List\(.*\)$') AND trim(u.name, ' ') <> ''),
r AS (SELECT business_id, sum(stars) AS s, count(*) AS n FROM reviews WHERE stars IS NOT NULL GROUP BY business_id)
SELECT c.category, count(*) AS businesses, coalesce(sum(r.n), 0) AS reviews, sum(r.s) / sum(r.n) AS avg_stars
FROM c LEFT JOIN r ON c.business_id = r.business_id
GROUP BY c.category

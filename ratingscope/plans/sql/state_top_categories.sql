WITH f AS (SELECT business_id, full_address, categories FROM (
             SELECT *, row_number() OVER (PARTITION BY business_id
                                          ORDER BY full_address ASC NULLS FIRST, categories ASC NULLS FIRST) AS rn
             FROM businesses) WHERE rn = 1),
s AS (SELECT business_id, categories,
             nullif(regexp_extract(rtrim(full_address, ' '), ', ([A-Z]{2}) ([0-9]{5}|[A-Z][0-9][A-Z] [0-9][A-Z][0-9])$', 1), '') AS state
      FROM f),
c AS (SELECT DISTINCT s.business_id, s.state, trim(u.name, ' ') AS category
      FROM s, unnest(string_split(regexp_extract(s.categories, '^List\((.*)\)$', 1), ', ')) AS u(name)
      WHERE regexp_matches(s.categories, '^List\(.*\)$') AND trim(u.name, ' ') <> '' AND s.state IS NOT NULL),
n AS (SELECT state, category, count(*) AS businesses FROM c GROUP BY state, category)
SELECT state, row_number() OVER (PARTITION BY state ORDER BY businesses DESC, category) AS rank, category, businesses
FROM n QUALIFY rank <= 3

WITH c AS (SELECT file_name, line_no, batch_id, feed,
              regexp_replace(regexp_replace(line, '^\x{FEFF}', ''), '\r$', '') AS clean
       FROM inbound_lines WHERE feed = 'business'),
f AS (SELECT *, list_transform(string_split(clean, '^'), lambda x: trim(x, ' ' || chr(9))) AS fields FROM c),
o AS (SELECT *, CASE WHEN trim(clean, ' ' || chr(9)) = '' THEN 'empty'
       WHEN fields[1] = 'business_id' THEN 'header'
       WHEN len(fields) > 3 THEN 'field_count'
       WHEN fields[1] = '' THEN 'bad_value' ELSE 'accepted' END AS outcome FROM f),
r AS (SELECT fields[1] AS business_id, nullif(fields[2], '') AS full_address, nullif(fields[3], '') AS categories, batch_id
      FROM o WHERE outcome = 'accepted'
      QUALIFY row_number() OVER (PARTITION BY fields[1], batch_id ORDER BY file_name DESC, line_no DESC) = 1),
v AS (SELECT *, lag(batch_id) OVER w AS before,
             lag(full_address) OVER w IS NOT DISTINCT FROM full_address AND lag(categories) OVER w IS NOT DISTINCT FROM categories AS same
      FROM r WINDOW w AS (PARTITION BY business_id ORDER BY batch_id))
SELECT business_id, batch_id AS from_batch, lead(batch_id) OVER (PARTITION BY business_id ORDER BY batch_id) AS until_batch,
       full_address, categories
FROM v WHERE before IS NULL OR NOT same

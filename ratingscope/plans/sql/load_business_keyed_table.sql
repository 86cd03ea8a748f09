WITH c AS (SELECT file_name, line_no, batch_id, feed,
              regexp_replace(regexp_replace(line, '^\x{FEFF}', ''), '\r$', '') AS clean
       FROM inbound_lines WHERE feed = 'business'),
f AS (SELECT *, list_transform(string_split(clean, '^'), lambda x: trim(x, ' ' || chr(9))) AS fields FROM c),
o AS (SELECT *, CASE WHEN trim(clean, ' ' || chr(9)) = '' THEN 'empty'
       WHEN fields[1] = 'business_id' THEN 'header'
       WHEN len(fields) > 3 THEN 'field_count'
       WHEN fields[1] = '' THEN 'bad_value' ELSE 'accepted' END AS outcome FROM f)
SELECT business_id, full_address, categories, batch_id FROM (
  SELECT fields[1] AS business_id, nullif(fields[2], '') AS full_address, nullif(fields[3], '') AS categories, batch_id,
         row_number() OVER (PARTITION BY fields[1] ORDER BY batch_id DESC, file_name DESC, line_no DESC) AS rn
  FROM o WHERE outcome = 'accepted') WHERE rn = 1

WITH c_business AS (SELECT file_name, line_no, batch_id, feed,
              regexp_replace(regexp_replace(line, '^\x{FEFF}', ''), '\r$', '') AS clean
       FROM inbound_lines WHERE feed = 'business'),
f_business AS (SELECT *, list_transform(string_split(clean, '^'), lambda x: trim(x, ' ' || chr(9))) AS fields FROM c_business),
o_business AS (SELECT feed, CASE WHEN trim(clean, ' ' || chr(9)) = '' THEN 'empty'
       WHEN fields[1] = 'business_id' THEN 'header'
       WHEN len(fields) > 3 THEN 'field_count'
       WHEN fields[1] = '' THEN 'bad_value' ELSE 'accepted' END AS outcome FROM f_business),
c_review AS (SELECT file_name, line_no, batch_id, feed,
              regexp_replace(regexp_replace(line, '^\x{FEFF}', ''), '\r$', '') AS clean
       FROM inbound_lines WHERE feed = 'review'),
f_review AS (SELECT *, list_transform(string_split(clean, '^'), lambda x: trim(x, ' ' || chr(9))) AS fields FROM c_review),
o_review AS (SELECT feed, CASE WHEN trim(clean, ' ' || chr(9)) = '' THEN 'empty'
       WHEN fields[1] = 'review_id' THEN 'header'
       WHEN len(fields) <> 4 THEN 'field_count'
       WHEN fields[1] = '' OR fields[2] = '' OR fields[3] = '' OR NOT regexp_full_match(coalesce(fields[4], ''), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN 'bad_value'
       ELSE 'accepted' END AS outcome FROM f_review),
c_movie AS (SELECT file_name, line_no, batch_id, feed,
              regexp_replace(regexp_replace(line, '^\x{FEFF}', ''), '\r$', '') AS clean
       FROM inbound_lines WHERE feed = 'movie'),
f_movie AS (SELECT *, list_transform(string_split(clean, '::'), lambda x: trim(x, ' ' || chr(9))) AS fields FROM c_movie),
o_movie AS (SELECT feed, CASE WHEN trim(clean, ' ' || chr(9)) = '' THEN 'empty'
       WHEN len(fields) <> 3 THEN 'field_count'
       WHEN NOT (regexp_full_match(coalesce(fields[1], ''), '[+-]?[0-9]+') AND TRY_CAST(fields[1] AS BIGINT) IS NOT NULL) OR fields[2] = '' THEN 'bad_value'
       ELSE 'accepted' END AS outcome FROM f_movie),
c_rating AS (SELECT file_name, line_no, batch_id, feed,
              regexp_replace(regexp_replace(line, '^\x{FEFF}', ''), '\r$', '') AS clean
       FROM inbound_lines WHERE feed = 'rating'),
f_rating AS (SELECT *, list_transform(string_split(clean, '::'), lambda x: trim(x, ' ' || chr(9))) AS fields FROM c_rating),
o_rating AS (SELECT feed, CASE WHEN trim(clean, ' ' || chr(9)) = '' THEN 'empty'
       WHEN len(fields) < 3 THEN 'field_count'
       WHEN NOT (regexp_full_match(coalesce(fields[1], ''), '[+-]?[0-9]+') AND TRY_CAST(fields[1] AS BIGINT) IS NOT NULL) OR NOT (regexp_full_match(coalesce(fields[2], ''), '[+-]?[0-9]+') AND TRY_CAST(fields[2] AS BIGINT) IS NOT NULL)
            OR NOT regexp_full_match(coalesce(fields[3], ''), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN 'bad_value'
       ELSE 'accepted' END AS outcome FROM f_rating)
SELECT feed, outcome, count(*) AS lines FROM (SELECT * FROM o_business UNION ALL SELECT * FROM o_review UNION ALL SELECT * FROM o_movie UNION ALL SELECT * FROM o_rating) GROUP BY feed, outcome

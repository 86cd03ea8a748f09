WITH c AS (SELECT file_name, line_no, batch_id, feed,
              regexp_replace(regexp_replace(line, '^\x{FEFF}', ''), '\r$', '') AS clean
       FROM inbound_lines WHERE feed = 'rating'),
f AS (SELECT *, list_transform(string_split(clean, '::'), lambda x: trim(x, ' ' || chr(9))) AS fields FROM c),
o AS (SELECT *, CASE WHEN trim(clean, ' ' || chr(9)) = '' THEN 'empty'
       WHEN len(fields) < 3 THEN 'field_count'
       WHEN NOT (regexp_full_match(coalesce(fields[1], ''), '[+-]?[0-9]+') AND TRY_CAST(fields[1] AS BIGINT) IS NOT NULL) OR NOT (regexp_full_match(coalesce(fields[2], ''), '[+-]?[0-9]+') AND TRY_CAST(fields[2] AS BIGINT) IS NOT NULL)
            OR NOT regexp_full_match(coalesce(fields[3], ''), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN 'bad_value'
       ELSE 'accepted' END AS outcome FROM f)
SELECT file_name, line_no, batch_id, CAST(fields[1] AS BIGINT) AS user_id, CAST(fields[2] AS BIGINT) AS movie_id, CAST(fields[3] AS DOUBLE) AS rating FROM o WHERE outcome = 'accepted'

WITH c AS (SELECT file_name, line_no, batch_id, feed,
              regexp_replace(regexp_replace(line, '^\x{FEFF}', ''), '\r$', '') AS clean
       FROM inbound_lines WHERE feed = 'movie'),
f AS (SELECT *, list_transform(string_split(clean, '::'), lambda x: trim(x, ' ' || chr(9))) AS fields FROM c),
o AS (SELECT *, CASE WHEN trim(clean, ' ' || chr(9)) = '' THEN 'empty'
       WHEN len(fields) <> 3 THEN 'field_count'
       WHEN NOT (regexp_full_match(coalesce(fields[1], ''), '[+-]?[0-9]+') AND TRY_CAST(fields[1] AS BIGINT) IS NOT NULL) OR fields[2] = '' THEN 'bad_value'
       ELSE 'accepted' END AS outcome FROM f)
, latest AS (
  SELECT movie_id, title, genres FROM (
    SELECT CAST(fields[1] AS BIGINT) AS movie_id, fields[2] AS title, nullif(fields[3], '') AS genres,
           row_number() OVER (PARTITION BY CAST(fields[1] AS BIGINT) ORDER BY batch_id DESC, file_name DESC, line_no DESC) AS rn
    FROM o WHERE outcome = 'accepted') WHERE rn = 1)
SELECT * FROM latest
UNION ALL
SELECT movie_id, title, genres FROM movies WHERE movie_id NOT IN (SELECT movie_id FROM latest)

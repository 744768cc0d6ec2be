-- Per landed file: its lines, those delivered more than once, and those quarantined.
WITH bad AS (
WITH l AS (SELECT file_name, line_no, line, regexp_replace(line, '\r$', '') AS body FROM rating_lines),
k AS (SELECT *, string_split(body, ',') AS f FROM l
      WHERE NOT regexp_full_match(body, '\s*') AND body <> 'UserID,MovieID,Rating,Timestamp'),
p AS (SELECT file_name, line_no, line, len(f) AS n, trim(f[1]) AS u, trim(f[2]) AS m, trim(f[3]) AS r FROM k),
t AS (SELECT file_name, line_no, line,
             CASE WHEN n < 3 THEN 'too_few_fields'
                  WHEN NOT regexp_full_match(u, '[+-]?[0-9]+') OR try_cast(u AS BIGINT) IS NULL THEN 'bad_user_id'
                  WHEN NOT regexp_full_match(m, '[+-]?[0-9]+') OR try_cast(m AS BIGINT) IS NULL THEN 'bad_movie_id'
                  WHEN NOT (regexp_full_match(r, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                            OR regexp_full_match(lower(r), '[+-]?nan|\+?inf(inity)?|-inf(inity)?'))
                       THEN 'bad_rating' END AS reason
      FROM p)
SELECT DISTINCT file_name, line_no, line, reason FROM t WHERE reason IS NOT NULL),
a AS (SELECT file_name, line_no, count(*) AS copies FROM rating_lines GROUP BY 1, 2),
q AS (SELECT DISTINCT file_name, line_no, true AS bad FROM bad)
SELECT file_name, count(*) AS n_lines, count(*) FILTER (WHERE copies > 1) AS n_redelivered,
       count(*) FILTER (WHERE bad) AS n_quarantined
FROM a LEFT JOIN q USING (file_name, line_no) GROUP BY 1

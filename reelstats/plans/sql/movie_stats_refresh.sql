-- Per-movie figures over the ratings table and the good landed lines together.
WITH landed AS (
WITH l AS (SELECT file_name, line_no, line, regexp_replace(line, '\r$', '') AS body FROM rating_lines),
k AS (SELECT *, string_split(body, ',') AS f FROM l
      WHERE NOT regexp_full_match(body, '\s*') AND body <> 'UserID,MovieID,Rating,Timestamp'),
p AS (SELECT file_name, line_no, line, len(f) AS n,
             trim(f[1]) AS u, trim(f[2]) AS m, trim(f[3]) AS r, f[4] AS ts FROM k),
t AS (SELECT *,
             CASE WHEN regexp_full_match(u, '[+-]?[0-9]+') THEN try_cast(u AS BIGINT) END AS user_id,
             CASE WHEN regexp_full_match(m, '[+-]?[0-9]+') THEN try_cast(m AS BIGINT) END AS movie_id,
             CASE WHEN regexp_full_match(r, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                  THEN try_cast(r AS DOUBLE)
                  WHEN regexp_full_match(lower(r), '[+-]?nan') THEN CAST('nan' AS DOUBLE)
                  WHEN regexp_full_match(lower(r), '\+?inf(inity)?') THEN CAST('inf' AS DOUBLE)
                  WHEN regexp_full_match(lower(r), '-inf(inity)?') THEN CAST('-inf' AS DOUBLE) END AS rating
      FROM p)
SELECT DISTINCT file_name, line_no, user_id, movie_id, rating, ts
FROM t WHERE n >= 3 AND user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL),
n AS (SELECT movie_id, sum(rating) AS total_new, count(*) AS n_new FROM landed GROUP BY 1),
b AS (SELECT movie_id, sum(rating) AS total, count(*) AS n FROM ratings
      WHERE rating IS NOT NULL AND movie_id IS NOT NULL GROUP BY 1)
SELECT movie_id, (coalesce(total, 0) + coalesce(total_new, 0)) / (coalesce(n, 0) + coalesce(n_new, 0)) AS avg_rating,
       coalesce(n, 0) + coalesce(n_new, 0) AS n_ratings, coalesce(n_new, 0) AS n_new, total / n AS avg_before
FROM b FULL JOIN n USING (movie_id)

-- Fixed-width report lines of the per-movie averages.
WITH s AS (
  SELECT s.movie_id, m.title, s.avg_rating, s.n_ratings
  FROM (SELECT movie_id, sum(rating) / count(*) AS avg_rating, count(*) AS n_ratings
        FROM ratings WHERE rating IS NOT NULL AND movie_id IS NOT NULL GROUP BY movie_id) s
  JOIN movies m ON m.movie_id = s.movie_id),
c AS (
  SELECT CAST(movie_id AS VARCHAR) AS c1, coalesce(substring(title, 1, 30), '') AS c2,
         CASE WHEN isnan(avg_rating) THEN 'NaN' ELSE printf('%.2f', avg_rating) END AS c3,
         CAST(n_ratings AS VARCHAR) AS c4
  FROM s)
SELECT CASE WHEN length(c1) >= 5 THEN c1 ELSE rpad(c1, 5, ' ') END || ' | ' ||
       CASE WHEN length(c2) >= 30 THEN c2 ELSE rpad(c2, 30, ' ') END || ' | ' ||
       CASE WHEN length(c3) >= 10 THEN c3 ELSE rpad(c3, 10, ' ') END || ' | ' || c4 AS line
FROM c

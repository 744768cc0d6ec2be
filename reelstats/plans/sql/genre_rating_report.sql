-- Fixed-width report lines of the per-genre averages, best first.
WITH s AS (
  SELECT genre, sum(rating) / count(*) AS avg_rating, count(*) AS n_ratings
  FROM (SELECT r.rating, unnest(string_split(m.genres, '|')) AS genre
        FROM ratings r JOIN movies m ON r.movie_id = m.movie_id WHERE r.rating IS NOT NULL) t
  GROUP BY genre),
c AS (
  SELECT avg_rating, genre, coalesce(genre, '') AS c1,
         CASE WHEN isnan(avg_rating) THEN 'NaN' ELSE printf('%.2f', avg_rating) END AS c2,
         CAST(n_ratings AS VARCHAR) AS c3
  FROM s)
SELECT CASE WHEN length(c1) >= 20 THEN c1 ELSE rpad(c1, 20, ' ') END || ' | ' ||
       CASE WHEN length(c2) >= 10 THEN c2 ELSE rpad(c2, 10, ' ') END || ' | ' || c3 AS line
FROM c ORDER BY avg_rating DESC, genre

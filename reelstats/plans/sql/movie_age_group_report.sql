-- Fixed-width report lines of the per-movie, per-age-band averages, by movie id.
WITH s AS (
  SELECT s.movie_id, m.title, s.age_group, s.avg_rating, s.n_ratings
  FROM (SELECT r.movie_id,
               CASE WHEN u.age <= 35 THEN '18-35' WHEN u.age <= 50 THEN '36-50'
                    WHEN u.age > 50 THEN 'trên 50' END AS age_group,
               sum(r.rating) / count(*) AS avg_rating, count(*) AS n_ratings
        FROM ratings r JOIN users u ON r.user_id = u.user_id
        WHERE r.rating IS NOT NULL GROUP BY 1, 2) s
  JOIN movies m ON m.movie_id = s.movie_id),
c AS (
  SELECT movie_id, CAST(movie_id AS VARCHAR) AS c1, coalesce(substring(title, 1, 30), '') AS c2,
         coalesce(age_group, '') AS c3,
         CASE WHEN isnan(avg_rating) THEN 'NaN' ELSE printf('%.2f', avg_rating) END AS c4,
         CAST(n_ratings AS VARCHAR) AS c5
  FROM s)
SELECT CASE WHEN length(c1) >= 5 THEN c1 ELSE rpad(c1, 5, ' ') END || ' | ' ||
       CASE WHEN length(c2) >= 30 THEN c2 ELSE rpad(c2, 30, ' ') END || ' | ' ||
       CASE WHEN length(c3) >= 12 THEN c3 ELSE rpad(c3, 12, ' ') END || ' | ' ||
       CASE WHEN length(c4) >= 10 THEN c4 ELSE rpad(c4, 10, ' ') END || ' | ' || c5 AS line
FROM c ORDER BY movie_id

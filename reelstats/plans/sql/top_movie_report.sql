-- One line naming the best-rated movie with five ratings, its average and count.
SELECT coalesce(title, '') || ' | ' ||
       CASE WHEN isnan(avg_rating) THEN 'NaN' ELSE printf('%.2f', avg_rating) END || ' | ' ||
       CAST(n_ratings AS VARCHAR) AS line
FROM (
  SELECT s.movie_id, m.title, s.avg_rating, s.n_ratings
  FROM (SELECT movie_id, sum(rating) / count(*) AS avg_rating, count(*) AS n_ratings
        FROM ratings WHERE rating IS NOT NULL AND movie_id IS NOT NULL GROUP BY movie_id) s
  JOIN movies m ON m.movie_id = s.movie_id
  WHERE s.n_ratings >= 5 AND NOT isnan(s.avg_rating)
  ORDER BY s.avg_rating DESC, s.movie_id, m.title
  LIMIT 1)

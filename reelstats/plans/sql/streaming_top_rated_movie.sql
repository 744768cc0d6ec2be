-- The best-rated movie with five ratings over the whole stream.
SELECT * FROM (
  SELECT s.movie_id, m.title, s.avg_rating, s.n_ratings
  FROM (SELECT movie_id, sum(rating) / count(*) AS avg_rating, count(*) AS n_ratings
        FROM ratings WHERE rating IS NOT NULL AND movie_id IS NOT NULL GROUP BY movie_id) s
  JOIN movies m ON m.movie_id = s.movie_id)
WHERE n_ratings >= 5 AND NOT isnan(avg_rating)
ORDER BY avg_rating DESC, movie_id, title
LIMIT 1

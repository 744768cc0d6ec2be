-- Catalogue movie ids with no counted rating.
SELECT DISTINCT movie_id FROM movies
WHERE movie_id IS NOT NULL
  AND movie_id NOT IN (SELECT movie_id FROM ratings WHERE rating IS NOT NULL AND movie_id IS NOT NULL)

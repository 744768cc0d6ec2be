-- Average rating and count per rated movie, one row per catalogue row of the movie.
SELECT s.movie_id, m.title, s.avg_rating, s.n_ratings
FROM (SELECT movie_id, sum(rating) / count(*) AS avg_rating, count(*) AS n_ratings
      FROM ratings WHERE rating IS NOT NULL AND movie_id IS NOT NULL GROUP BY movie_id) s
JOIN movies m ON m.movie_id = s.movie_id

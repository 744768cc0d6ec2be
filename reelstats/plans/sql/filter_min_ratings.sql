-- Per-movie figures kept when the movie has at least five counted ratings.
SELECT movie_id, sum(rating) / count(*) AS avg_rating, count(*) AS n_ratings
FROM ratings WHERE rating IS NOT NULL AND movie_id IS NOT NULL GROUP BY movie_id HAVING count(*) >= 5

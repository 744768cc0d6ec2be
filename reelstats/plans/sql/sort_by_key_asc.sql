-- Per-movie figures ordered by movie id.
SELECT movie_id, sum(rating) / count(*) AS avg_rating, count(*) AS n_ratings
FROM ratings WHERE rating IS NOT NULL GROUP BY movie_id ORDER BY movie_id

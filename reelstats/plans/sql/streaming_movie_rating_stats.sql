-- Average rating and count per movie id over all counted ratings, catalogued or not.
SELECT movie_id, sum(rating) / count(*) AS avg_rating, count(*) AS n_ratings
FROM ratings WHERE rating IS NOT NULL AND movie_id IS NOT NULL
GROUP BY movie_id

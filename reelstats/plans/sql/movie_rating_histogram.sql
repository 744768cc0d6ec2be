-- Number of ratings at each rating value for each movie.
SELECT movie_id, rating, count(*) AS n_ratings
FROM ratings WHERE movie_id IS NOT NULL AND rating IS NOT NULL
GROUP BY 1, 2

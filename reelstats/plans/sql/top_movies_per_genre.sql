-- The ten best-rated movies with five ratings in each genre any catalogue row lists.
WITH s AS (SELECT movie_id, sum(rating) / count(*) AS avg_rating, count(*) AS n_ratings
           FROM ratings WHERE rating IS NOT NULL AND movie_id IS NOT NULL GROUP BY 1),
     g AS (SELECT DISTINCT movie_id, genre
           FROM (SELECT movie_id, unnest(string_split(genres, '|')) AS genre FROM movies) x),
     c AS (SELECT g.genre, s.movie_id, s.avg_rating, s.n_ratings
           FROM s JOIN g ON s.movie_id = g.movie_id
           WHERE s.n_ratings >= 5 AND NOT isnan(s.avg_rating))
SELECT genre, CAST(rk AS INTEGER) AS rank, movie_id, avg_rating, n_ratings
FROM (SELECT *, row_number() OVER (PARTITION BY genre ORDER BY avg_rating DESC, movie_id) AS rk FROM c) t
WHERE rk <= 10

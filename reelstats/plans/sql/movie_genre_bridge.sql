-- Distinct (movie, genre) pairs over all catalogue rows.
SELECT DISTINCT movie_id, genre
FROM (SELECT movie_id, unnest(string_split(genres, '|')) AS genre FROM movies) g

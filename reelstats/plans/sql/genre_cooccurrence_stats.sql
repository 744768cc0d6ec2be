-- Pairs of genres listed together on a catalogue row, with the number of such movies.
WITH mr AS (SELECT row_number() OVER () AS rid, movie_id, genres FROM movies),
     g AS (SELECT DISTINCT rid, movie_id, genre
           FROM (SELECT rid, movie_id, unnest(string_split(genres, '|')) AS genre FROM mr) x)
SELECT a.genre AS genre_a, b.genre AS genre_b, count(DISTINCT a.movie_id) AS n_movies
FROM g a JOIN g b ON a.rid = b.rid AND a.genre < b.genre
GROUP BY 1, 2

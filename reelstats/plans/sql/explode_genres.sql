-- One row per genre element of each catalogue row, repeats kept.
SELECT movie_id, unnest(string_split(genres, '|')) AS genre FROM movies

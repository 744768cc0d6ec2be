-- Each catalogue row's genre list, split on a literal pipe.
SELECT movie_id, string_split(genres, '|') AS genre_list FROM movies

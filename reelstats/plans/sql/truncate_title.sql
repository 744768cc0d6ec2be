-- Each catalogue title cut to its first 30 characters.
SELECT movie_id, title, substring(title, 1, 30) AS short_title FROM movies

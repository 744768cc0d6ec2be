-- Movie ids whose catalogue rows disagree on title or genres.
SELECT movie_id, sum(n) AS n_rows, count(*) AS n_versions
FROM (SELECT movie_id, title, genres, count(*) AS n FROM movies GROUP BY ALL) v
GROUP BY movie_id HAVING count(*) >= 2

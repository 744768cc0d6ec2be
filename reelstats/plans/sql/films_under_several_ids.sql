-- Titles that several movie ids carry, with the ratings of all these ids taken together.
WITH k AS (SELECT DISTINCT movie_id, lower(regexp_replace(trim(title), ' +', ' ', 'g')) AS title_key
           FROM movies WHERE movie_id IS NOT NULL AND title IS NOT NULL),
r AS (SELECT movie_id, sum(rating) AS total, count(*) AS n FROM ratings WHERE rating IS NOT NULL GROUP BY 1)
SELECT title_key, list(movie_id ORDER BY movie_id) AS movie_ids,
       sum(total) / sum(n) AS avg_rating, CAST(coalesce(sum(n), 0) AS BIGINT) AS n_ratings
FROM k LEFT JOIN r USING (movie_id) WHERE title_key <> '' GROUP BY 1 HAVING count(*) > 1

-- Ratings rows whose movie or user is null or missing from its dimension.
WITH mi AS (SELECT DISTINCT movie_id FROM movies WHERE movie_id IS NOT NULL),
     ui AS (SELECT DISTINCT user_id FROM users WHERE user_id IS NOT NULL),
     f AS (SELECT r.*, mi.movie_id IS NOT NULL AS mk, ui.user_id IS NOT NULL AS uk
           FROM ratings r
           LEFT JOIN mi ON r.movie_id = mi.movie_id
           LEFT JOIN ui ON r.user_id = ui.user_id)
SELECT user_id, movie_id, rating, ts, file_name,
       CASE WHEN NOT mk AND NOT uk THEN 'both' WHEN NOT mk THEN 'movie' ELSE 'user' END AS missing
FROM f WHERE NOT mk OR NOT uk

-- (user, movie) pairs rated more than once, with their rating spread and files.
SELECT user_id, movie_id, count(*) AS n_rows,
       min(rating) FILTER (WHERE NOT isnan(rating)) AS min_rating,
       max(rating) FILTER (WHERE NOT isnan(rating)) AS max_rating,
       count(DISTINCT file_name) AS n_files
FROM ratings WHERE user_id IS NOT NULL AND movie_id IS NOT NULL
GROUP BY 1, 2 HAVING count(*) >= 2

-- Movies drawing at least one percent of rating rows with a movie id, with exact counts.
WITH c AS (SELECT movie_id, count(*) AS c FROM ratings WHERE movie_id IS NOT NULL GROUP BY 1)
SELECT movie_id, CAST(c AS DOUBLE) AS est_rows FROM c
WHERE c >= 0.01 * (SELECT sum(c) FROM c)

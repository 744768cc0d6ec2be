-- Movie averages shrunk toward the overall mean with a prior weight of five ratings.
WITH c AS (SELECT sum(rating) / count(*) AS c FROM ratings WHERE rating IS NOT NULL),
     s AS (SELECT movie_id, sum(rating) / count(*) AS r, count(*) AS v
           FROM ratings WHERE rating IS NOT NULL AND movie_id IS NOT NULL GROUP BY 1)
SELECT movie_id, r AS avg_rating, v AS n_ratings, (v * r + 5 * c.c) / (v + 5) AS weighted_score
FROM s CROSS JOIN c

-- Rating sum and count per movie and gender code over every users row of the rater.
SELECT r.movie_id, u.gender, sum(r.rating) AS rating_sum, count(*) AS n_ratings
FROM ratings r JOIN users u ON r.user_id = u.user_id
WHERE r.rating IS NOT NULL GROUP BY 1, 2

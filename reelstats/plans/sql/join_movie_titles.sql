-- Per-movie rating sum and count with the title of every catalogue row.
SELECT s.movie_id, m.title, s.rating_sum, s.n_ratings
FROM (SELECT movie_id, sum(rating) AS rating_sum, count(*) AS n_ratings
      FROM ratings WHERE rating IS NOT NULL GROUP BY movie_id) s
JOIN movies m ON m.movie_id = s.movie_id

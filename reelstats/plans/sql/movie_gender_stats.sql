-- Average rating and count per movie and rater gender code, over every users row of the rater.
SELECT s.movie_id, m.title, s.gender, s.avg_rating, s.n_ratings
FROM (SELECT r.movie_id, u.gender, sum(r.rating) / count(*) AS avg_rating, count(*) AS n_ratings
      FROM ratings r JOIN users u ON r.user_id = u.user_id
      WHERE r.rating IS NOT NULL GROUP BY r.movie_id, u.gender) s
JOIN movies m ON m.movie_id = s.movie_id
ORDER BY s.movie_id

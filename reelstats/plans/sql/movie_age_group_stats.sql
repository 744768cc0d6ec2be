-- Average rating and count per movie and rater age band, over every users row of the rater.
SELECT s.movie_id, m.title, s.age_group, s.avg_rating, s.n_ratings
FROM (SELECT r.movie_id,
             CASE WHEN u.age <= 35 THEN '18-35' WHEN u.age <= 50 THEN '36-50'
                  WHEN u.age > 50 THEN 'trên 50' END AS age_group,
             sum(r.rating) / count(*) AS avg_rating, count(*) AS n_ratings
      FROM ratings r JOIN users u ON r.user_id = u.user_id
      WHERE r.rating IS NOT NULL GROUP BY 1, 2) s
JOIN movies m ON m.movie_id = s.movie_id
ORDER BY s.movie_id

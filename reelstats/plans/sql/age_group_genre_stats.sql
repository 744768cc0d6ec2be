-- Average rating and count per rater age band and genre, over every users and movies row.
SELECT age_group, genre, sum(rating) / count(*) AS avg_rating, count(*) AS n_ratings
FROM (SELECT CASE WHEN u.age <= 35 THEN '18-35' WHEN u.age <= 50 THEN '36-50'
                  WHEN u.age > 50 THEN 'trên 50' END AS age_group,
             r.rating, unnest(string_split(m.genres, '|')) AS genre
      FROM ratings r
      JOIN users u ON r.user_id = u.user_id
      JOIN movies m ON r.movie_id = m.movie_id
      WHERE r.rating IS NOT NULL) t
GROUP BY 1, 2

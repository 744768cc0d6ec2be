-- The ten best-rated catalogued movies with five contributions for each rater age band.
WITH c AS (
  SELECT CASE WHEN u.age <= 35 THEN '18-35' WHEN u.age <= 50 THEN '36-50'
              WHEN u.age > 50 THEN 'trên 50' END AS age_group,
         r.movie_id, sum(r.rating) / count(*) AS avg_rating, count(*) AS n_ratings
  FROM ratings r JOIN users u ON r.user_id = u.user_id
  WHERE r.rating IS NOT NULL AND r.movie_id IN (SELECT movie_id FROM movies)
  GROUP BY 1, 2)
SELECT age_group, CAST(rk AS INTEGER) AS rank, movie_id, avg_rating, n_ratings
FROM (SELECT *, row_number() OVER (PARTITION BY age_group ORDER BY avg_rating DESC, movie_id) AS rk
      FROM c WHERE n_ratings >= 5 AND NOT isnan(avg_rating)) t
WHERE rk <= 10

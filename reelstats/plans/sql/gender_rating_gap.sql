-- Per catalogued movie, male minus female average when each side has five contributions.
WITH c AS (
  SELECT r.movie_id, u.gender, r.rating
  FROM ratings r JOIN users u ON r.user_id = u.user_id
  WHERE r.rating IS NOT NULL AND u.gender IN ('M', 'F')
    AND r.movie_id IN (SELECT movie_id FROM movies)),
a AS (
  SELECT movie_id,
         sum(rating) FILTER (WHERE gender = 'M') AS sm, count(*) FILTER (WHERE gender = 'M') AS n_m,
         sum(rating) FILTER (WHERE gender = 'F') AS sf, count(*) FILTER (WHERE gender = 'F') AS n_f
  FROM c GROUP BY movie_id)
SELECT movie_id, sm / n_m AS avg_m, n_m, sf / n_f AS avg_f, n_f, sm / n_m - sf / n_f AS gap
FROM a WHERE n_m >= 5 AND n_f >= 5

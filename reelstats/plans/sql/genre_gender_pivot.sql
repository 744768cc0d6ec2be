-- Per genre, male, female and other raters' averages and counts side by side.
WITH c AS (
  SELECT CASE WHEN u.gender = 'M' THEN 'm' WHEN u.gender = 'F' THEN 'f' ELSE 'other' END AS b,
         r.rating, unnest(string_split(m.genres, '|')) AS genre
  FROM ratings r
  JOIN users u ON r.user_id = u.user_id
  JOIN movies m ON r.movie_id = m.movie_id
  WHERE r.rating IS NOT NULL)
SELECT genre,
       CASE WHEN count(*) FILTER (WHERE b = 'm') > 0
            THEN sum(rating) FILTER (WHERE b = 'm') / count(*) FILTER (WHERE b = 'm') END AS avg_m,
       count(*) FILTER (WHERE b = 'm') AS n_m,
       CASE WHEN count(*) FILTER (WHERE b = 'f') > 0
            THEN sum(rating) FILTER (WHERE b = 'f') / count(*) FILTER (WHERE b = 'f') END AS avg_f,
       count(*) FILTER (WHERE b = 'f') AS n_f,
       CASE WHEN count(*) FILTER (WHERE b = 'other') > 0
            THEN sum(rating) FILTER (WHERE b = 'other') / count(*) FILTER (WHERE b = 'other') END AS avg_other,
       count(*) FILTER (WHERE b = 'other') AS n_other
FROM c GROUP BY genre

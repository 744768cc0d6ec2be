-- The values of ascending rank ceil(n/4), ceil(n/2) and ceil(3n/4) of each movie with five ratings.
WITH ranked AS (
  SELECT movie_id, rating,
         row_number() OVER (PARTITION BY movie_id ORDER BY rating) AS rk,
         count(*) OVER (PARTITION BY movie_id) AS n
  FROM ratings
  WHERE rating IS NOT NULL AND NOT isnan(rating) AND movie_id IS NOT NULL)
SELECT movie_id,
       max(rating) FILTER (WHERE rk = CAST(ceil(n * 0.25) AS BIGINT)) AS p25,
       max(rating) FILTER (WHERE rk = CAST(ceil(n * 0.5) AS BIGINT)) AS p50,
       max(rating) FILTER (WHERE rk = CAST(ceil(n * 0.75) AS BIGINT)) AS p75
FROM ranked WHERE n >= 5 GROUP BY movie_id

-- The genre contribution value of ascending rank ceil(n/2), the exact median this query returns.
WITH c AS (
  SELECT genre, rating
  FROM (SELECT r.rating, unnest(string_split(m.genres, '|')) AS genre
        FROM ratings r JOIN movies m ON r.movie_id = m.movie_id
        WHERE r.rating IS NOT NULL AND NOT isnan(r.rating)) t),
ranked AS (
  SELECT genre, rating,
         row_number() OVER (PARTITION BY genre ORDER BY rating) AS rk,
         count(*) OVER (PARTITION BY genre) AS n
  FROM c)
SELECT genre, rating AS median_rating FROM ranked WHERE rk = CAST(ceil(n * 0.5) AS BIGINT)

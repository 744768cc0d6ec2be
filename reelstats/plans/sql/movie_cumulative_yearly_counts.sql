-- Per movie and readable UTC year, that year's count and the running total up to it.
WITH r AS (
  SELECT movie_id, try_cast(regexp_extract(ts, '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) AS secs
  FROM ratings WHERE rating IS NOT NULL AND movie_id IS NOT NULL),
c AS (
  SELECT movie_id, CAST(year(make_timestamp(secs * 1000000)) AS VARCHAR) AS rating_year, count(*) AS n_ratings
  FROM r WHERE secs BETWEEN -62135596800 AND 253402300799 GROUP BY 1, 2)
SELECT movie_id, rating_year, n_ratings,
       CAST(sum(n_ratings) OVER (PARTITION BY movie_id ORDER BY CAST(rating_year AS INTEGER)
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cumulative_ratings
FROM c

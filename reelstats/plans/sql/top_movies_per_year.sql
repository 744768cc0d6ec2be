-- The ten best-rated movies with five ratings in each readable UTC rating year.
WITH r AS (
  SELECT movie_id, rating, try_cast(regexp_extract(ts, '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) AS secs
  FROM ratings WHERE rating IS NOT NULL AND movie_id IS NOT NULL),
c AS (
  SELECT CAST(year(make_timestamp(secs * 1000000)) AS VARCHAR) AS rating_year, movie_id,
         sum(rating) / count(*) AS avg_rating, count(*) AS n_ratings
  FROM r WHERE secs BETWEEN -62135596800 AND 253402300799
  GROUP BY 1, 2)
SELECT rating_year, CAST(rk AS INTEGER) AS rank, movie_id, avg_rating, n_ratings
FROM (SELECT *, row_number() OVER (PARTITION BY rating_year ORDER BY avg_rating DESC, movie_id) AS rk
      FROM c WHERE n_ratings >= 5 AND NOT isnan(avg_rating)) t
WHERE rk <= 10

-- Average rating and count per movie id and UTC rating year.
WITH r AS (
  SELECT movie_id, rating,
         try_cast(regexp_extract(ts, '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) AS secs
  FROM ratings WHERE rating IS NOT NULL AND movie_id IS NOT NULL)
SELECT movie_id,
       CASE WHEN secs BETWEEN -62135596800 AND 253402300799
            THEN CAST(year(make_timestamp(secs * 1000000)) AS VARCHAR) ELSE 'unknown' END AS rating_year,
       sum(rating) / count(*) AS avg_rating, count(*) AS n_ratings
FROM r GROUP BY 1, 2

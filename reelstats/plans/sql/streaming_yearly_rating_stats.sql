-- Average rating and count per UTC rating year over the whole stream.
WITH r AS (
  SELECT rating, try_cast(regexp_extract(ts, '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) AS secs
  FROM ratings WHERE rating IS NOT NULL)
SELECT CASE WHEN secs BETWEEN -62135596800 AND 253402300799
            THEN CAST(year(make_timestamp(secs * 1000000)) AS VARCHAR) ELSE 'unknown' END AS rating_year,
       sum(rating) / count(*) AS avg_rating, count(*) AS n_ratings
FROM r GROUP BY 1 

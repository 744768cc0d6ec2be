-- Each user's latest rating of each movie by readable event second.
WITH r AS (
  SELECT user_id, movie_id, rating, loaded_at,
         try_cast(regexp_extract(ts, '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) AS secs
  FROM ratings WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL)
SELECT user_id, movie_id, rating, make_timestamp(secs * 1000000) AS event_time
FROM r WHERE secs BETWEEN -62135596800 AND 253402300799
QUALIFY row_number() OVER (PARTITION BY user_id, movie_id
                           ORDER BY secs DESC, loaded_at DESC, rating DESC) = 1

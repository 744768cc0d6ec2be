-- Each rating with the number and average of its movie's ratings in earlier seconds.
WITH r AS (
  SELECT user_id, movie_id, rating,
         try_cast(regexp_extract(ts, '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) AS secs
  FROM ratings WHERE rating IS NOT NULL AND movie_id IS NOT NULL),
t AS (SELECT * FROM r WHERE secs BETWEEN -62135596800 AND 253402300799),
s AS (SELECT movie_id, secs, sum(rating) AS total, count(*) AS n FROM t GROUP BY 1, 2),
b AS (SELECT movie_id, secs, coalesce(sum(n) OVER w, 0) AS n, sum(total) OVER w AS total FROM s
      WINDOW w AS (PARTITION BY movie_id ORDER BY secs ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT user_id, movie_id, rating, make_timestamp(secs * 1000000) AS event_time,
       CAST(n AS BIGINT) AS n_before, total / n AS avg_before
FROM t JOIN b USING (movie_id, secs)

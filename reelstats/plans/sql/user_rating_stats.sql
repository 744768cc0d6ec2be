-- Per rater: average, count, distinct movies and first and last readable event time.
WITH r AS (
  SELECT user_id, movie_id, rating,
         try_cast(regexp_extract(ts, '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) AS s
  FROM ratings WHERE rating IS NOT NULL AND user_id IS NOT NULL),
t AS (
  SELECT *, CASE WHEN s BETWEEN -62135596800 AND 253402300799
                 THEN make_timestamp(s * 1000000) END AS event_time
  FROM r)
SELECT user_id, sum(rating) / count(*) AS avg_rating, count(*) AS n_ratings,
       count(DISTINCT movie_id) AS n_movies, min(event_time) AS first_rated, max(event_time) AS last_rated
FROM t GROUP BY user_id

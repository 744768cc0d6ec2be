-- Per UTC event day, average and count of ratings loaded at most seven days after their event.
WITH r AS (
  SELECT rating, loaded_at, try_cast(regexp_extract(ts, '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) AS secs
  FROM ratings WHERE rating IS NOT NULL)
SELECT CAST(make_timestamp(secs * 1000000) AS DATE) AS rating_day,
       sum(rating) / count(*) AS avg_rating, count(*) AS n_ratings
FROM r
WHERE secs BETWEEN -62135596800 AND 253402300799
  AND epoch_us(loaded_at) <= (secs + 604800) * 1000000
GROUP BY 1

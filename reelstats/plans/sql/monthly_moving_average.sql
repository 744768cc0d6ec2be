-- Monthly average with a trailing three-month average over every month in the rated span.
WITH r AS (
  SELECT rating, try_cast(regexp_extract(ts, '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) AS secs
  FROM ratings WHERE rating IS NOT NULL),
m AS (
  SELECT CAST(date_trunc('month', make_timestamp(secs * 1000000)) AS DATE) AS month, rating
  FROM r WHERE secs BETWEEN -62135596800 AND 253402300799),
s AS (SELECT month, sum(rating) AS s, count(*) AS n FROM m GROUP BY 1),
cal AS (
  SELECT CAST(unnest(generate_series(CAST((SELECT min(month) FROM s) AS TIMESTAMP),
                                     CAST((SELECT max(month) FROM s) AS TIMESTAMP),
                                     INTERVAL 1 MONTH)) AS DATE) AS month)
SELECT strftime(cal.month, '%Y-%m') AS rating_month,
       CASE WHEN coalesce(s.n, 0) > 0 THEN s.s / s.n END AS avg_rating,
       coalesce(s.n, 0) AS n_ratings,
       (SELECT CASE WHEN sum(s2.n) > 0 THEN sum(s2.s) / sum(s2.n) END
        FROM s s2 WHERE s2.month BETWEEN cal.month - INTERVAL 2 MONTH AND cal.month) AS trailing_avg_3m
FROM cal LEFT JOIN s ON cal.month = s.month

-- Users by the month they first rated in, and how many of them rate in each later month.
WITH r AS (
  SELECT user_id, try_cast(regexp_extract(ts, '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) AS secs
  FROM ratings WHERE rating IS NOT NULL AND user_id IS NOT NULL),
m AS (SELECT DISTINCT user_id, CAST(date_trunc('month', make_timestamp(secs * 1000000)) AS DATE) AS m
      FROM r WHERE secs BETWEEN -62135596800 AND 253402300799),
f AS (SELECT user_id, min(m) AS f FROM m GROUP BY 1),
n AS (SELECT f, count(*) AS n_users FROM f GROUP BY 1)
SELECT strftime(f, '%Y-%m') AS cohort_month, CAST(date_diff('month', f, m) AS INT) AS months_since,
       count(*) AS n_active, n_users, count(*) / n_users AS retention
FROM m JOIN f USING (user_id) JOIN n USING (f) GROUP BY f, m, n_users

-- The report lines of all seven analyses, tagged with the analysis name.
SELECT 'movie_rating_stats' AS analysis, line FROM (
WITH s AS (
  SELECT s.movie_id, m.title, s.avg_rating, s.n_ratings
  FROM (SELECT movie_id, sum(rating) / count(*) AS avg_rating, count(*) AS n_ratings
        FROM ratings WHERE rating IS NOT NULL AND movie_id IS NOT NULL GROUP BY movie_id) s
  JOIN movies m ON m.movie_id = s.movie_id),
c AS (
  SELECT CAST(movie_id AS VARCHAR) AS c1, coalesce(substring(title, 1, 30), '') AS c2,
         CASE WHEN isnan(avg_rating) THEN 'NaN' ELSE printf('%.2f', avg_rating) END AS c3,
         CAST(n_ratings AS VARCHAR) AS c4
  FROM s)
SELECT CASE WHEN length(c1) >= 5 THEN c1 ELSE rpad(c1, 5, ' ') END || ' | ' ||
       CASE WHEN length(c2) >= 30 THEN c2 ELSE rpad(c2, 30, ' ') END || ' | ' ||
       CASE WHEN length(c3) >= 10 THEN c3 ELSE rpad(c3, 10, ' ') END || ' | ' || c4 AS line
FROM c
) r
UNION ALL
SELECT 'top_rated_movie' AS analysis, line FROM (
SELECT coalesce(title, '') || ' | ' ||
       CASE WHEN isnan(avg_rating) THEN 'NaN' ELSE printf('%.2f', avg_rating) END || ' | ' ||
       CAST(n_ratings AS VARCHAR) AS line
FROM (
  SELECT s.movie_id, m.title, s.avg_rating, s.n_ratings
  FROM (SELECT movie_id, sum(rating) / count(*) AS avg_rating, count(*) AS n_ratings
        FROM ratings WHERE rating IS NOT NULL AND movie_id IS NOT NULL GROUP BY movie_id) s
  JOIN movies m ON m.movie_id = s.movie_id
  WHERE s.n_ratings >= 5 AND NOT isnan(s.avg_rating)
  ORDER BY s.avg_rating DESC, s.movie_id, m.title
  LIMIT 1)
) r
UNION ALL
SELECT 'genre_rating_stats' AS analysis, line FROM (
WITH s AS (
  SELECT genre, sum(rating) / count(*) AS avg_rating, count(*) AS n_ratings
  FROM (SELECT r.rating, unnest(string_split(m.genres, '|')) AS genre
        FROM ratings r JOIN movies m ON r.movie_id = m.movie_id WHERE r.rating IS NOT NULL) t
  GROUP BY genre),
c AS (
  SELECT avg_rating, genre, coalesce(genre, '') AS c1,
         CASE WHEN isnan(avg_rating) THEN 'NaN' ELSE printf('%.2f', avg_rating) END AS c2,
         CAST(n_ratings AS VARCHAR) AS c3
  FROM s)
SELECT CASE WHEN length(c1) >= 20 THEN c1 ELSE rpad(c1, 20, ' ') END || ' | ' ||
       CASE WHEN length(c2) >= 10 THEN c2 ELSE rpad(c2, 10, ' ') END || ' | ' || c3 AS line
FROM c
) r
UNION ALL
SELECT 'movie_gender_stats' AS analysis, line FROM (
WITH s AS (
  SELECT s.movie_id, m.title, s.gender, s.avg_rating, s.n_ratings
  FROM (SELECT r.movie_id, u.gender, sum(r.rating) / count(*) AS avg_rating, count(*) AS n_ratings
        FROM ratings r JOIN users u ON r.user_id = u.user_id
        WHERE r.rating IS NOT NULL GROUP BY r.movie_id, u.gender) s
  JOIN movies m ON m.movie_id = s.movie_id),
c AS (
  SELECT movie_id, CAST(movie_id AS VARCHAR) AS c1, coalesce(substring(title, 1, 30), '') AS c2,
         CASE WHEN gender = 'M' THEN 'nam' ELSE 'nữ' END AS c3,
         CASE WHEN isnan(avg_rating) THEN 'NaN' ELSE printf('%.2f', avg_rating) END AS c4,
         CAST(n_ratings AS VARCHAR) AS c5
  FROM s)
SELECT CASE WHEN length(c1) >= 5 THEN c1 ELSE rpad(c1, 5, ' ') END || ' | ' ||
       CASE WHEN length(c2) >= 30 THEN c2 ELSE rpad(c2, 30, ' ') END || ' | ' ||
       CASE WHEN length(c3) >= 10 THEN c3 ELSE rpad(c3, 10, ' ') END || ' | ' ||
       CASE WHEN length(c4) >= 10 THEN c4 ELSE rpad(c4, 10, ' ') END || ' | ' || c5 AS line
FROM c
) r
UNION ALL
SELECT 'movie_age_group_stats' AS analysis, line FROM (
WITH s AS (
  SELECT s.movie_id, m.title, s.age_group, s.avg_rating, s.n_ratings
  FROM (SELECT r.movie_id,
               CASE WHEN u.age <= 35 THEN '18-35' WHEN u.age <= 50 THEN '36-50'
                    WHEN u.age > 50 THEN 'trên 50' END AS age_group,
               sum(r.rating) / count(*) AS avg_rating, count(*) AS n_ratings
        FROM ratings r JOIN users u ON r.user_id = u.user_id
        WHERE r.rating IS NOT NULL GROUP BY 1, 2) s
  JOIN movies m ON m.movie_id = s.movie_id),
c AS (
  SELECT movie_id, CAST(movie_id AS VARCHAR) AS c1, coalesce(substring(title, 1, 30), '') AS c2,
         coalesce(age_group, '') AS c3,
         CASE WHEN isnan(avg_rating) THEN 'NaN' ELSE printf('%.2f', avg_rating) END AS c4,
         CAST(n_ratings AS VARCHAR) AS c5
  FROM s)
SELECT CASE WHEN length(c1) >= 5 THEN c1 ELSE rpad(c1, 5, ' ') END || ' | ' ||
       CASE WHEN length(c2) >= 30 THEN c2 ELSE rpad(c2, 30, ' ') END || ' | ' ||
       CASE WHEN length(c3) >= 12 THEN c3 ELSE rpad(c3, 12, ' ') END || ' | ' ||
       CASE WHEN length(c4) >= 10 THEN c4 ELSE rpad(c4, 10, ' ') END || ' | ' || c5 AS line
FROM c
) r
UNION ALL
SELECT 'occupation_rating_stats' AS analysis, line FROM (
WITH cu AS (SELECT user_id, occupation_id FROM users
            QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY line_no DESC) = 1),
     co AS (SELECT occupation_id, occupation FROM occupations
            QUALIFY row_number() OVER (PARTITION BY occupation_id ORDER BY line_no DESC) = 1),
     s AS (SELECT coalesce(CASE WHEN cu.occupation_id IS NOT NULL
                                THEN coalesce(co.occupation, CAST(cu.occupation_id AS VARCHAR)) END,
                           'unknown') AS occupation,
                  sum(r.rating) / count(*) AS avg_rating, count(*) AS n_ratings
           FROM ratings r
           LEFT JOIN cu ON r.user_id = cu.user_id
           LEFT JOIN co ON cu.occupation_id = co.occupation_id
           WHERE r.rating IS NOT NULL GROUP BY 1),
     c AS (SELECT occupation, occupation AS c1,
                  CASE WHEN isnan(avg_rating) THEN 'NaN' ELSE printf('%.2f', avg_rating) END AS c2,
                  CAST(n_ratings AS VARCHAR) AS c3
           FROM s)
SELECT CASE WHEN length(c1) >= 25 THEN c1 ELSE rpad(c1, 25, ' ') END || ' | ' ||
       CASE WHEN length(c2) >= 10 THEN c2 ELSE rpad(c2, 10, ' ') END || ' | ' || c3 AS line
FROM c
) r
UNION ALL
SELECT 'yearly_rating_stats' AS analysis, line FROM (
WITH r AS (
  SELECT rating, try_cast(regexp_extract(ts, '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) AS secs
  FROM ratings WHERE rating IS NOT NULL),
s AS (
  SELECT CASE WHEN secs BETWEEN -62135596800 AND 253402300799
              THEN CAST(year(make_timestamp(secs * 1000000)) AS VARCHAR) ELSE 'unknown' END AS rating_year,
         sum(rating) / count(*) AS avg_rating, count(*) AS n_ratings
  FROM r GROUP BY 1),
c AS (SELECT rating_year, rating_year AS c1,
             CASE WHEN isnan(avg_rating) THEN 'NaN' ELSE printf('%.2f', avg_rating) END AS c2,
             CAST(n_ratings AS VARCHAR) AS c3
      FROM s)
SELECT CASE WHEN length(c1) >= 10 THEN c1 ELSE rpad(c1, 10, ' ') END || ' | ' ||
       CASE WHEN length(c2) >= 15 THEN c2 ELSE rpad(c2, 15, ' ') END || ' | ' || c3 AS line
FROM c
) r

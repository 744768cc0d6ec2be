-- Rows of each of the seven analyses.
SELECT 'movie_rating_stats' AS analysis, count(*) AS n_rows FROM (
SELECT s.movie_id, m.title, s.avg_rating, s.n_ratings
FROM (SELECT movie_id, sum(rating) / count(*) AS avg_rating, count(*) AS n_ratings
      FROM ratings WHERE rating IS NOT NULL AND movie_id IS NOT NULL GROUP BY movie_id) s
JOIN movies m ON m.movie_id = s.movie_id
) r
UNION ALL
SELECT 'top_rated_movie' AS analysis, count(*) AS n_rows FROM (
SELECT * FROM (
  SELECT s.movie_id, m.title, s.avg_rating, s.n_ratings
  FROM (SELECT movie_id, sum(rating) / count(*) AS avg_rating, count(*) AS n_ratings
        FROM ratings WHERE rating IS NOT NULL AND movie_id IS NOT NULL GROUP BY movie_id) s
  JOIN movies m ON m.movie_id = s.movie_id)
WHERE n_ratings >= 5 AND NOT isnan(avg_rating)
ORDER BY avg_rating DESC, movie_id, title
LIMIT 1
) r
UNION ALL
SELECT 'genre_rating_stats' AS analysis, count(*) AS n_rows FROM (
SELECT genre, sum(rating) / count(*) AS avg_rating, count(*) AS n_ratings
FROM (SELECT r.rating, unnest(string_split(m.genres, '|')) AS genre
      FROM ratings r JOIN movies m ON r.movie_id = m.movie_id
      WHERE r.rating IS NOT NULL) t
GROUP BY genre
ORDER BY avg_rating DESC, genre
) r
UNION ALL
SELECT 'movie_gender_stats' AS analysis, count(*) AS n_rows FROM (
SELECT s.movie_id, m.title, s.gender, s.avg_rating, s.n_ratings
FROM (SELECT r.movie_id, u.gender, sum(r.rating) / count(*) AS avg_rating, count(*) AS n_ratings
      FROM ratings r JOIN users u ON r.user_id = u.user_id
      WHERE r.rating IS NOT NULL GROUP BY r.movie_id, u.gender) s
JOIN movies m ON m.movie_id = s.movie_id
ORDER BY s.movie_id
) r
UNION ALL
SELECT 'movie_age_group_stats' AS analysis, count(*) AS n_rows FROM (
SELECT s.movie_id, m.title, s.age_group, s.avg_rating, s.n_ratings
FROM (SELECT r.movie_id,
             CASE WHEN u.age <= 35 THEN '18-35' WHEN u.age <= 50 THEN '36-50'
                  WHEN u.age > 50 THEN 'trên 50' END AS age_group,
             sum(r.rating) / count(*) AS avg_rating, count(*) AS n_ratings
      FROM ratings r JOIN users u ON r.user_id = u.user_id
      WHERE r.rating IS NOT NULL GROUP BY 1, 2) s
JOIN movies m ON m.movie_id = s.movie_id
ORDER BY s.movie_id
) r
UNION ALL
SELECT 'occupation_rating_stats' AS analysis, count(*) AS n_rows FROM (
WITH cu AS (SELECT user_id, occupation_id FROM users
            QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY line_no DESC) = 1),
     co AS (SELECT occupation_id, occupation FROM occupations
            QUALIFY row_number() OVER (PARTITION BY occupation_id ORDER BY line_no DESC) = 1)
SELECT coalesce(CASE WHEN cu.occupation_id IS NOT NULL
                     THEN coalesce(co.occupation, CAST(cu.occupation_id AS VARCHAR)) END,
                'unknown') AS occupation,
       sum(r.rating) / count(*) AS avg_rating, count(*) AS n_ratings
FROM ratings r
LEFT JOIN cu ON r.user_id = cu.user_id
LEFT JOIN co ON cu.occupation_id = co.occupation_id
WHERE r.rating IS NOT NULL
GROUP BY 1
ORDER BY 1
) r
UNION ALL
SELECT 'yearly_rating_stats' AS analysis, count(*) AS n_rows FROM (
WITH r AS (
  SELECT rating, try_cast(regexp_extract(ts, '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) AS secs
  FROM ratings WHERE rating IS NOT NULL)
SELECT CASE WHEN secs BETWEEN -62135596800 AND 253402300799
            THEN CAST(year(make_timestamp(secs * 1000000)) AS VARCHAR) ELSE 'unknown' END AS rating_year,
       sum(rating) / count(*) AS avg_rating, count(*) AS n_ratings
FROM r GROUP BY 1 ORDER BY 1
) r

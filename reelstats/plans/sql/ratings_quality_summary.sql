-- Rows of the ratings table matching each data-quality check.
WITH mi AS (SELECT DISTINCT movie_id FROM movies WHERE movie_id IS NOT NULL),
     ui AS (SELECT DISTINCT user_id FROM users WHERE user_id IS NOT NULL),
     f AS (SELECT r.*, mi.movie_id IS NOT NULL AS mk, ui.user_id IS NOT NULL AS uk,
                  try_cast(regexp_extract(r.ts, '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) AS secs
           FROM ratings r
           LEFT JOIN mi ON r.movie_id = mi.movie_id
           LEFT JOIN ui ON r.user_id = ui.user_id)
SELECT 'total_rows' AS "check", count(*) AS n_rows FROM f
UNION ALL SELECT 'null_user_id', count(*) FILTER (WHERE user_id IS NULL) FROM f
UNION ALL SELECT 'null_movie_id', count(*) FILTER (WHERE movie_id IS NULL) FROM f
UNION ALL SELECT 'null_rating', count(*) FILTER (WHERE rating IS NULL) FROM f
UNION ALL SELECT 'rating_out_of_range',
                 count(*) FILTER (WHERE rating IS NOT NULL
                                    AND (isnan(rating) OR rating NOT IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)))
          FROM f
UNION ALL SELECT 'unknown_year',
                 count(*) FILTER (WHERE secs IS NULL OR secs NOT BETWEEN -62135596800 AND 253402300799) FROM f
UNION ALL SELECT 'unknown_movie', count(*) FILTER (WHERE movie_id IS NOT NULL AND NOT mk) FROM f
UNION ALL SELECT 'unknown_user', count(*) FILTER (WHERE user_id IS NOT NULL AND NOT uk) FROM f
UNION ALL SELECT 'repeated_row',
                 (SELECT count(*) FROM ratings) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ratings) d)

-- Average rating and count per genre and UTC rating year.
WITH r AS (
  SELECT movie_id, rating,
         try_cast(regexp_extract(ts, '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) AS secs
  FROM ratings WHERE rating IS NOT NULL),
ry AS (
  SELECT movie_id, rating,
         CASE WHEN secs BETWEEN -62135596800 AND 253402300799
              THEN CAST(year(make_timestamp(secs * 1000000)) AS VARCHAR) ELSE 'unknown' END AS rating_year
  FROM r)
SELECT genre, rating_year, sum(rating) / count(*) AS avg_rating, count(*) AS n_ratings
FROM (SELECT ry.rating, ry.rating_year, unnest(string_split(m.genres, '|')) AS genre
      FROM ry JOIN movies m ON ry.movie_id = m.movie_id) t
GROUP BY 1, 2

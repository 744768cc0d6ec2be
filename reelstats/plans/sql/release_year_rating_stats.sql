-- Average rating and count by the (YYYY) year at the end of the movie title.
SELECT CASE WHEN regexp_matches(m.title, '\(([0-9]{4})\)\s*$')
            THEN regexp_extract(m.title, '\(([0-9]{4})\)\s*$', 1) ELSE 'unknown' END AS release_year,
       sum(r.rating) / count(*) AS avg_rating, count(*) AS n_ratings
FROM ratings r JOIN movies m ON r.movie_id = m.movie_id
WHERE r.rating IS NOT NULL
GROUP BY 1

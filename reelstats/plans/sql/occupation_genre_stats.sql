-- Average rating and count per occupation of the rater's latest users line and genre.
WITH cu AS (SELECT user_id, occupation_id FROM users
            QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY line_no DESC) = 1),
     co AS (SELECT occupation_id, occupation FROM occupations
            QUALIFY row_number() OVER (PARTITION BY occupation_id ORDER BY line_no DESC) = 1),
     ro AS (SELECT r.movie_id, r.rating,
                   coalesce(CASE WHEN cu.occupation_id IS NOT NULL
                                 THEN coalesce(co.occupation, CAST(cu.occupation_id AS VARCHAR)) END,
                            'unknown') AS occupation
            FROM ratings r
            LEFT JOIN cu ON r.user_id = cu.user_id
            LEFT JOIN co ON cu.occupation_id = co.occupation_id
            WHERE r.rating IS NOT NULL)
SELECT occupation, genre, sum(rating) / count(*) AS avg_rating, count(*) AS n_ratings
FROM (SELECT ro.occupation, ro.rating, unnest(string_split(m.genres, '|')) AS genre
      FROM ro JOIN movies m ON ro.movie_id = m.movie_id) t
GROUP BY 1, 2

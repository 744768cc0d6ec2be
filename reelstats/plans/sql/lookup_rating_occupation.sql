-- Each counted rating with its user's current occupation, or 'unknown'.
WITH cu AS (SELECT user_id, occupation_id FROM users
            QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY line_no DESC) = 1),
     co AS (SELECT occupation_id, occupation FROM occupations
            QUALIFY row_number() OVER (PARTITION BY occupation_id ORDER BY line_no DESC) = 1)
SELECT r.user_id, r.movie_id, r.rating,
       coalesce(CASE WHEN cu.occupation_id IS NOT NULL
                     THEN coalesce(co.occupation, CAST(cu.occupation_id AS VARCHAR)) END,
                'unknown') AS occupation
FROM ratings r
LEFT JOIN cu ON r.user_id = cu.user_id
LEFT JOIN co ON cu.occupation_id = co.occupation_id
WHERE r.rating IS NOT NULL
